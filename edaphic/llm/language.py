"""Language identification by the nearest centroid.

A text becomes a vector of hashed letter trigrams, weighted by term frequency and inverse document
frequency and scaled to length 1. Every language has several centroids, clusters of its example texts,
so that different kinds of text in one language each find a near one. The language of the nearest
centroid by cosine wins; a text that lies further from it than any text of its length should is rejected
as being in none of the languages.

A text that is null or has no letter is ``und`` with score 0, and rejected. Repeated rows are treated
like any other. ``keep_known`` returns its input's columns unchanged, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.llm.batches import text_slices

BUCKETS = 4096
CENTROIDS = 4
EXAMPLES = 250
SLICE_BYTES = 4_000_000
ROWS = 500
UNKNOWN = "und"
#: ASCII letters in lower case, and all bytes of other characters, stay; the rest counts as a space.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def trigram_counts(texts: pa.StringArray) -> np.ndarray:
    """A row of BUCKETS trigram counts for each text."""
    texts = pa.concat_arrays([pc.utf8_lower(texts)])
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
    data = texts.buffers()[2]
    letters = FOLDED[np.frombuffer(data, np.uint8)[:ends[-1]]] if data is not None and ends[-1] else np.zeros(0, np.uint8)
    if len(letters) < 3:
        return np.zeros((len(texts), BUCKETS), np.float32)
    doc = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    key = letters[:-2].astype(np.uint32)
    for step in (letters[1:-1], letters[2:]):
        key = key * np.uint32(0x01000193) ^ step * np.uint32(0x9E3779B1)
    column = (key >> np.uint32(20)).astype(np.int64)
    valid = (letters[1:-1] != 32) & (doc[:-2] == doc[2:])
    counts = np.bincount((doc[:-2] * BUCKETS + column)[valid], minlength=len(texts) * BUCKETS)
    return counts.reshape(len(texts), BUCKETS).astype(np.float32)


def scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def has_letter(texts: pa.StringArray) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\pL"), dtype=bool)


@dataclass
class LanguageModel:
    """Centroids with their languages, the trigram weights, and how near a text must lie."""

    languages: list[str]
    of_centroid: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray
    nearness: float

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return scaled(np.log1p(counts) * self.weights)

    def predict(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the number of its language (-1: none), its cosine and whether it is rejected."""
        if not len(self.languages):
            return np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool)
        if len(texts) > ROWS:  # a row of counts for each text: some at a time, however short they are
            parts = [self.predict(texts.slice(i, ROWS)) for i in range(0, len(texts), ROWS)]
            return tuple(map(np.concatenate, zip(*parts)))
        counts = trigram_counts(texts)
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best].astype(float), 0, 1)
        blank = ~has_letter(texts)
        rejected = blank | (score < self.nearness * expected_cosine((counts > 0).sum(axis=1)))
        return np.where(blank, -1, self.of_centroid[best]), np.where(blank, 0.0, score), rejected


def expected_cosine(distinct: np.ndarray) -> np.ndarray:
    """How the cosine to a centroid grows with the number of different trigrams a text has: as the square
    root, since a text covers that part of the centroid, up to a level that longer texts share."""
    return np.sqrt(np.minimum(distinct, 400) / 400)


def cluster(rows: np.ndarray, k: int, passes: int = 20) -> np.ndarray:
    """Centroids of up to ``k`` clusters by cosine; starting points lie far from each other."""
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    centroids = rows[chosen]
    for _ in range(passes):
        member = (rows @ centroids.T).argmax(axis=1)
        centroids = scaled(np.stack([rows[member == i].sum(axis=0) if (member == i).any() else centroids[i]
                                     for i in range(len(centroids))]))
    return centroids


def sample_by(rows: DataFrame, label: str, per_label: int, key: str) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``; all rows where there are fewer."""
    sizes = rows.groupBy(label).count().collect()  # one row per label
    share = F.lit(0.0)
    for r in sizes:
        share = F.when(F.col(label) == r[label], min(1.0, per_label / r["count"])).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = EXAMPLES) -> LanguageModel:
    """Learns from about ``per_language`` example texts of each language; rows without a language or
    without a letter teach nothing."""

    def run(batches):
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            counts = [row.tobytes() for i in range(0, len(texts), ROWS)
                      for row in np.minimum(trigram_counts(texts.slice(i, ROWS)), 65_535).astype(np.uint16)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.binary())], ["lang", "counts"]).filter(
                pa.array(has_letter(texts)))

    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text")).filter("lang is not null and text is not null")
    rows = sorted(sample_by(known, "lang", per_language, "id").select("lang", "text")
                  .mapInArrow(run, "lang string, counts binary").collect())
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, BUCKETS)), np.ones(BUCKETS), 0.0)
    counts = np.stack([np.frombuffer(r["counts"], np.uint16) for r in rows]).astype(np.float32)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.05
    vectors = scaled(np.log1p(counts) * weights)
    label = np.array([languages.index(r["lang"]) for r in rows])
    parts = [cluster(vectors[label == i], CENTROIDS) for i in range(len(languages))]
    of_centroid = np.repeat(np.arange(len(languages)), list(map(len, parts)))
    centroids = np.concatenate(parts).astype(np.float32)
    nearest = (vectors @ centroids.T).max(axis=1) / np.maximum(expected_cosine((counts > 0).sum(axis=1)), 1e-6)
    return LanguageModel(languages, of_centroid, centroids, weights, 0.5 * float(np.quantile(nearest, 0.01)))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        names = pa.array([*sent.value.languages, UNKNOWN])
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            found, score, rejected = sent.value.predict(texts)
            lang = names.take(pa.array(np.where(found < 0, len(names) - 1, found)))
            yield pa.RecordBatch.from_arrays([part.column(0), lang, pa.array(score), pa.array(rejected)],
                                             ["id", "lang_pred", "score", "rejected"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed(
        "id", id_col)


def keep_known(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text is in one of the model's languages, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part, texts in text_slices(batches, text_col, SLICE_BYTES):
            yield part.filter(pa.array(~sent.value.predict(texts)[2]))

    return docs.mapInArrow(run, docs.schema)
