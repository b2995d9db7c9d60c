"""A quality classifier that learns from trusted good texts and from web text that nobody has judged.

Most collections have some texts known to be good and very many unknown ones, but no fair sample of bad ones.
The unknown texts are a mixture: a share of them, the class prior, is as good as the trusted ones. The risk of
calling a bad text good is therefore what the unknown texts contribute, less what their good share would. This
difference is an unbiased estimate, but with few examples training can drive it below zero, which no risk can
be; then the step goes against it, so that the classifier doesn't learn the examples by heart.

The class prior isn't given. A first classifier tells trusted from unknown texts. Above a high enough score
there are hardly any bad texts, so there the share of unknown texts above the score, divided by that of trusted
ones, is the prior; the score is chosen for which this quotient, with its margin of error, is least.

A text is described by the shares of its hashed words and of their shapes (capitals, small letters, digits and
signs), by how often a word follows itself, how much few words make up, and its length. A null text is empty;
an empty text is described by its length alone. Repeated rows get equal scores. Columns other than the id and
the text are not read. Without any trusted or any unknown example every text gets the score THRESHOLD.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.llm.batches import list_column, list_counts, text_slices
from edaphic.llm.language import sample_by

THRESHOLD = 0.3
#: Texts to learn from, at most about so many of each kind.
TRUSTED, UNKNOWN = 4000, 8000
WORDS, SHAPES = 1 << 13, 1 << 10
REPEATED, CONCENTRATED, SHORT = range(WORDS + SHAPES, WORDS + SHAPES + 3)
FEATURES = WORDS + SHAPES + 3
SLICE_BYTES = 4_000_000
SHAPE_PATTERNS = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{Lm}]+", "a"), (r"\p{N}+", "0"))
AROUND = " .,;:!?\"'()[]{}<>|*#$%&"


@dataclass
class Described:
    """Sparse rows of features: those of all texts one after another, and how many each text has."""

    feature: np.ndarray
    value: np.ndarray
    counts: np.ndarray

    def product(self, weights: np.ndarray) -> np.ndarray:
        row = np.repeat(np.arange(len(self.counts)), self.counts)
        return np.bincount(row, weights[self.feature] * self.value, minlength=len(self.counts))

    def take(self, rows: np.ndarray) -> "Described":
        starts = np.cumsum(self.counts) - self.counts
        counts = self.counts[rows]
        at = np.repeat(starts[rows] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        return Described(self.feature[at], self.value[at], counts)


def _hashes(words: pa.StringArray, size: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode()) for w in words.to_pylist()), np.int64, len(words)) % size


def describe(texts: pa.StringArray) -> Described:
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    words, codes = coded.dictionary, np.asarray(coded.indices).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), list_counts(lists))
    if len(words):
        real = np.asarray(pc.not_equal(words, ""), dtype=bool)[codes]
        text, codes = text[real], codes[real]
    total = np.bincount(text, minlength=len(texts))
    shapes = words
    for pattern, letter in SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, letter)
    shapes = shapes.dictionary_encode()
    shape_of = WORDS + _hashes(shapes.dictionary, SHAPES)[np.asarray(shapes.indices)] if len(words) else np.zeros(0, np.int64)
    word_of = _hashes(pc.utf8_trim(pc.utf8_lower(words), AROUND), WORDS)
    keys, n = np.unique(np.concatenate([text * FEATURES + word_of[codes], text * FEATURES + shape_of[codes]]), return_counts=True)
    row, feature = keys // FEATURES, keys % FEATURES
    share = n / total[row]
    again = np.bincount(text[1:][(codes[1:] == codes[:-1]) & (text[1:] == text[:-1])], minlength=len(texts))
    concentrated = np.bincount(row, share ** 2 * (feature < WORDS), minlength=len(texts))
    whole = np.arange(len(texts))
    row = np.concatenate([row, whole, whole, whole])
    feature = np.concatenate([feature, np.repeat([REPEATED, CONCENTRATED, SHORT], len(texts))])
    value = np.concatenate([np.sqrt(share), 3 * again / np.maximum(total, 1), 3 * concentrated, 1 / (1 + total / 20)])
    order = np.argsort(row, kind="stable")
    return Described(feature[order].astype(np.int32), value[order].astype(np.float32), np.bincount(row, minlength=len(texts)))


@dataclass
class QualityModel:
    """Weights of the features, the value at which a text counts as good, and the estimated class prior."""

    weights: np.ndarray
    cut: float
    prior: float

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """From 0 to 1; THRESHOLD and more means good."""
        value = describe(texts).product(self.weights) - self.cut
        return 1 / (1 + np.exp(-np.clip(value + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def minimise_risk(trusted: Described, unknown: Described, prior: float | None, steps: int = 800, batch: int = 128,
                  rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> np.ndarray:
    """Weights with a small non-negative unbiased risk. Without a prior, all unknown texts count as bad."""
    rng = np.random.default_rng(seed)
    weights, mean, square = (np.zeros(FEATURES) for _ in range(3))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for step in range(1, steps + 1):
        good = trusted.take(rng.integers(len(trusted.counts), size=batch))
        mixed = unknown.take(rng.integers(len(unknown.counts), size=2 * batch))
        f_good, f_mixed = good.product(weights), mixed.product(weights)
        to_good = -sigmoid(-f_good) / batch  # slope of the loss of calling good texts bad
        to_mixed = sigmoid(f_mixed) / (2 * batch)
        if prior is not None:
            bad_risk = np.logaddexp(0, f_mixed).mean() - prior * np.logaddexp(0, f_good).mean()
            correction = prior * sigmoid(f_good) / batch
            if bad_risk >= 0:
                to_good = prior * to_good - correction
            else:
                to_good, to_mixed = correction, -to_mixed
        slope = decay * weights
        for part, pull in ((good, to_good), (mixed, to_mixed)):
            slope += np.bincount(part.feature, part.value * np.repeat(pull, part.counts), minlength=FEATURES)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return weights


def shares_above(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return 1 - np.searchsorted(np.sort(values), cuts) / len(values)


def estimate_prior(trusted: np.ndarray, unknown: np.ndarray) -> float:
    """The share of good texts among the unknown ones, from scores of examples not used in training."""
    cuts = np.unique(trusted)
    above_trusted, above_unknown = shares_above(trusted, cuts), shares_above(unknown, cuts)
    margin = np.sqrt(np.log(40) / (2 * len(trusted))) + np.sqrt(np.log(40) / (2 * len(unknown)))
    best = np.argmin((above_unknown + margin) / above_trusted)
    return float(np.clip(above_unknown[best] / above_trusted[best], 0.01, 0.99))


def best_cut(trusted: np.ndarray, unknown: np.ndarray, prior: float) -> float:
    """The value with the least estimated share of wrong verdicts, in the middle of those about as good."""
    cuts = np.unique(np.concatenate([trusted, unknown]))
    above = shares_above(trusted, cuts)
    wrong = prior * (1 - above) + np.maximum(0, shares_above(unknown, cuts) - prior * above)
    good = cuts[wrong <= wrong.min() + 0.002]
    return float((good[0] + good[-1]) / 2)


def train(trusted: Described, unknown: Described) -> QualityModel:
    """Fits the classifier on three quarters of the examples; prior and cut come from the others."""
    if not len(trusted.counts) or not len(unknown.counts):
        return QualityModel(np.zeros(FEATURES), 0.0, float("nan"))
    def split(rows: Described) -> tuple[Described, Described]:
        aside = np.arange(len(rows.counts)) % 4 == 0
        return rows.take(np.flatnonzero(~aside)) if len(aside) > 1 else rows, rows.take(np.flatnonzero(aside))

    (good, good_aside), (mixed, mixed_aside) = split(trusted), split(unknown)
    first = minimise_risk(good, mixed, None)
    prior = estimate_prior(good_aside.product(first), mixed_aside.product(first))
    weights = minimise_risk(good, mixed, prior)
    return QualityModel(weights, best_cut(good_aside.product(weights), mixed_aside.product(weights), prior), prior)


def fit_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                n_trusted: int = TRUSTED, n_unknown: int = UNKNOWN) -> QualityModel:
    """Learns from about ``n_trusted`` of the documents whose ids are in ``trusted_ids`` and about ``n_unknown``
    of all ``docs``, both chosen by a hash of the id."""

    def run(batches):
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            found = describe(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), list_column(found.feature, found.counts), list_column(found.value, found.counts)],
                ["id", "trusted", "feature", "value"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    ids = trusted_ids.select(F.col(id_col).alias("id")).distinct()
    chosen = sample_by(ids.withColumn("trusted", F.lit(True)), "trusted", n_trusted, "id")
    examples = rows.join(F.broadcast(chosen), "id").unionByName(
        sample_by(rows.withColumn("trusted", F.lit(False)), "trusted", n_unknown, "id"))
    # Features of a bounded number of texts, of each no more than there are features.
    sample = (examples.select("id", "trusted", "text").mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, "
              "trusted boolean, feature array<int>, value array<float>").toArrow().sort_by("id"))

    def part(trusted: bool) -> Described:
        kept = sample.filter(pc.equal(sample["trusted"], trusted)).combine_chunks()
        if not kept.num_rows:
            return Described(np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(0, np.int64))
        lists = kept["feature"].combine_chunks()
        return Described(np.asarray(lists.flatten()), np.asarray(kept["value"].combine_chunks().flatten()), list_counts(lists))

    return train(part(True), part(False))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, ``score`` (0 to 1) and ``predicted`` int."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            score = sent.value.score(texts)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                                             ["id", "score", "predicted"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
