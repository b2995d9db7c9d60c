"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

Each distinct word gets an embedding, the sum of a few rows of a hashed table, so that no vocabulary has
to be kept and two words hardly ever share all rows. Filters of several widths run over the words of a
text; the strongest response of each filter anywhere in the text goes into a logistic output, so a long
text is judged by its worst passage. A convolution over embeddings is a sum of one term per word and
position, so these terms are computed once for each distinct word.

Every labelled text teaches the filters. Starting weights are learned from some texts of each label. Groups of texts
then go on from these weights side by side, and the changes that they make are averaged, in a few rounds.

Texts of different languages respond at different levels. The threshold is therefore calibrated for each
language on all labelled texts kept out of training, a fifth of them, with the language predicted from the text, and scores are
shifted so that every language's threshold lies at the same score.

A null or empty text has no words and gets the score of an empty text. Repeated rows are treated like any
other. ``keep_harmless`` returns its input's columns unchanged, whatever their names.
"""

from __future__ import annotations

import copy
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.llm.batches import list_counts, text_slices
from edaphic.llm.language import LanguageModel, sample_by
from edaphic.session import stored

THRESHOLD = 0.7
EXAMPLES = 3000
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
TABLE = 1 << 15
HASHES = 3
TAPS = sum(WIDTHS)
MIN_TEXTS = 3
ROUNDS = 2
GROUP_TEXTS, GROUP_STEPS, GROUP_RATE = 2000, 60, 0.01
ASIDE = 5
#: Outputs are counted in steps of 1 / BINS to find the thresholds.
BINS = 100
SLICE_BYTES = 3_000_000
AROUND = " \t\r\n.,;:!?\"'()[]{}<>|*#$%&"


def word_rows(words: list[str]) -> np.ndarray:
    """The rows of the hashed table for each word, in lower case and without punctuation around it."""
    h = np.fromiter((zlib.crc32(w.lower().strip(AROUND).encode()) for w in words), np.uint64, len(words))
    mixed = h * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([(mixed >> np.uint64(64 - 15 * (i + 1))) % np.uint64(TABLE) for i in range(HASHES)], axis=1).astype(np.int64)


def distinct_words(texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the texts, the number of each word in order, and words per text. As many empty
    words as the widest filter has end each text, so that each filter has a place even in an empty one."""
    ended = pc.binary_join_element_wise(texts, " x" * max(WIDTHS), "")
    lists = pc.ascii_split_whitespace(ended)
    counts = list_counts(lists)
    coded = lists.flatten().dictionary_encode()
    codes = np.asarray(coded.indices).astype(np.int64)
    ends = np.cumsum(counts)
    words = [*coded.dictionary.to_pylist(), ""]
    codes[np.concatenate([ends - 1 - i for i in range(max(WIDTHS))])] = len(words) - 1
    return words, codes, counts


def leave_out_overhang(response: np.ndarray, ends: np.ndarray, width: int) -> None:
    """Keeps the places from which a filter would reach into the next text out of the maximum."""
    for i in range(1, width):
        response[ends - i] = -np.inf


@dataclass
class ToxicityModel:
    """Weights of the classifier, and each language's threshold on its output."""

    table: np.ndarray
    filters: np.ndarray  # TAPS x SIZE x FILTERS
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    languages: LanguageModel
    thresholds: np.ndarray  # one per language, the last for texts of none

    def logits(self, texts: pa.StringArray) -> np.ndarray:
        words, codes, counts = distinct_words(texts)
        terms = np.einsum("ws,tsf->twf", self.table[word_rows(words)].sum(axis=1), self.filters, optimize=True)
        starts = np.cumsum(counts) - counts
        pooled, tap = [], 0
        for width in WIDTHS:
            response = terms[tap][codes]
            for i in range(1, width):
                response[:-i] += terms[tap + i][codes[i:]]
            leave_out_overhang(response, starts + counts, width)
            pooled.append(np.maximum.reduceat(response, starts))
            tap += width
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        return hidden @ self.out + self.out_bias

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """From 0 to 1; THRESHOLD and more means toxic."""
        if not len(texts):
            return np.zeros(0)
        language = self.languages.predict(texts)[0]
        shifted = self.logits(texts).astype(float) - self.thresholds[language]
        return 1 / (1 + np.exp(-np.clip(shifted + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def _common_words(texts: pa.StringArray, min_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the hashed table for each distinct word of the examples, the number of each word in order, and
    words per text. Words of fewer than ``min_texts`` texts would only let the model remember these texts, and
    count as empty."""
    step = 250
    hashes, counts = [], []
    for i in range(0, len(texts), step):
        words, codes, n = distinct_words(texts.slice(i, step))
        table = word_rows(words)
        hashes.append((table @ np.array([1, TABLE, TABLE ** 2]))[codes])
        counts.append(n)
    found, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    del hashes
    counts = np.concatenate(counts)
    in_texts = np.zeros(len(found), np.int32)
    for end, n in zip(np.cumsum(counts).tolist(), counts.tolist()):
        in_texts[np.unique(codes[end - n:end])] += 1
    empty = int(np.searchsorted(found, word_rows([""]) @ np.array([1, TABLE, TABLE ** 2]))[0])
    codes = np.where(in_texts[codes] < min_texts, empty, codes).astype(np.int32)
    return np.stack([found % TABLE, found // TABLE % TABLE, found // TABLE ** 2], axis=1), codes, counts


def starting_model(languages: LanguageModel, seed: int = 7) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    return ToxicityModel(
        rng.normal(0, 0.02, (TABLE, SIZE)).astype(np.float32),
        rng.normal(0, 0.3, (TAPS, SIZE, FILTERS)).astype(np.float32),
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
        0.0, languages, np.zeros(len(languages.languages) + 1))


@dataclass
class Progress:
    """What Adam knows of earlier steps, with which training goes on."""

    moments: dict[str, tuple[np.ndarray, np.ndarray]]
    table_square: np.ndarray
    step: int = 0


def train(model: ToxicityModel, texts: pa.StringArray, toxic: np.ndarray, share: float, steps: int,
          progress: Progress | None = None, min_texts: int = 1, batch: int = 64, rate: float = 0.02, seed: int = 7) -> Progress:
    """Fits the model's weights to the examples by at least ``steps`` steps of Adam, in whole passes. ``share`` is that
    of toxic texts among all examples there are, which gives both labels the same weight."""
    rng = np.random.default_rng(seed)
    weight = np.where(toxic == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
    params = {"filters": model.filters, "bias": model.bias, "out": model.out, "out_bias": np.array([model.out_bias], np.float32)}
    if progress is None:
        progress = Progress({k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}, np.full(TABLE, 1e-6, np.float32))
    if not len(toxic):
        return progress
    rows, codes, counts = _common_words(texts, min_texts)
    ends = np.cumsum(counts)
    taught = np.arange(len(toxic))
    moments, table_square, step = progress.moments, progress.table_square, progress.step
    steps += step
    while step < steps:
        taught = rng.permutation(taught)
        for first in range(0, len(taught), batch):
            docs = taught[first:first + batch]
            own = np.concatenate([codes[ends[d] - counts[d]:ends[d]] for d in docs])
            starts = np.cumsum(counts[docs]) - counts[docs]
            found, at = np.unique(own, return_inverse=True)
            vectors = model.table[rows[found]].sum(axis=1)
            where, pooled, tap = [], [], 0
            for width in WIDTHS:
                response = (vectors @ model.filters[tap])[at]
                for i in range(1, width):
                    response[:-i] += (vectors @ model.filters[tap + i])[at[i:]]
                leave_out_overhang(response, starts + counts[docs], width)
                spots = np.stack([s + response[s:e].argmax(axis=0) for s, e in zip(starts, [*starts[1:], len(own)])])
                where.append(spots)
                pooled.append(np.take_along_axis(response, spots, axis=0))
                tap += width
            before = np.concatenate(pooled, axis=1) + model.bias
            hidden = np.maximum(before, 0)
            logit = hidden @ model.out + params["out_bias"][0]
            error = ((1 / (1 + np.exp(-logit)) - toxic[docs]) * weight[docs] / len(docs)).astype(np.float32)
            back = error[:, None] * model.out * (before > 0)
            grads = {"filters": np.zeros_like(model.filters), "bias": back.sum(axis=0), "out": hidden.T @ error,
                     "out_bias": error.sum(keepdims=True)}
            to_words, tap = np.zeros_like(vectors), 0
            for k, width in enumerate(WIDTHS):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(width):
                    word = at[where[k] + i]
                    grads["filters"][tap] = np.einsum("dfs,df->sf", vectors[word], part)
                    np.add.at(to_words, word, part[:, :, None] * model.filters[tap].T)
                    tap += 1
            step += 1
            for name, value in params.items():
                mean, square = moments[name]
                mean += 0.1 * (grads[name] - mean)
                square += 0.001 * (grads[name] ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            touched = np.flatnonzero(np.abs(to_words).sum(axis=1) > 0)
            places = rows[found[touched]].ravel()
            moved = np.repeat(to_words[touched], HASHES, axis=0)
            np.add.at(table_square, places, (moved ** 2).mean(axis=1))
            np.add.at(model.table, places, -5 * rate * moved / np.sqrt(table_square[places])[:, None])
    model.out_bias = float(params["out_bias"][0])
    progress.step = step
    return progress


def weights_of(model: ToxicityModel) -> np.ndarray:
    return np.concatenate([model.table.ravel(), model.filters.ravel(), model.bias, model.out, [model.out_bias]]).astype(float)


def set_weights(model: ToxicityModel, weights: np.ndarray) -> None:
    at = 0
    for name in ("table", "filters", "bias", "out"):
        old = getattr(model, name)
        setattr(model, name, weights[at:at + old.size].reshape(old.shape).astype(np.float32))
        at += old.size
    model.out_bias = float(weights[at])


def train_on_all(model: ToxicityModel, progress: Progress, examples: DataFrame, share: float, n_groups: int) -> None:
    """One round over ``examples`` (id, text, toxic): each group of texts changes the weights by itself. A weight then
    moves by the mean change of the groups that changed it, so a word that few groups have is learned too."""
    sent = examples.sparkSession.sparkContext.broadcast((model, progress))
    before = weights_of(model)

    def run(group: pa.Table) -> pa.Table:
        own, known = copy.deepcopy(sent.value)
        group = group.sort_by([("id", "ascending"), ("text", "ascending")])
        train(own, group["text"].combine_chunks().cast(pa.string()), np.asarray(group["toxic"]).astype(np.int64), share, GROUP_STEPS, known,
              min_texts=MIN_TEXTS, rate=GROUP_RATE)
        change = weights_of(own) - weights_of(sent.value[0])
        places = np.flatnonzero(change)
        return pa.table({"place": pa.array(places.astype(np.int32)), "change": pa.array(change[places])})

    grouped = examples.withColumn("_group", F.pmod(F.xxhash64("id", F.lit("group")), F.lit(n_groups))).groupBy("_group")
    mean = (grouped.applyInArrow(run, "place int, change double").groupBy("place").agg(F.avg("change").alias("change"))
            .toArrow())  # at most one row per weight
    before[np.asarray(mean["place"])] += np.asarray(mean["change"])
    set_weights(model, before)
    sent.unpersist()


def calibrate(model: ToxicityModel, examples: DataFrame) -> None:
    """Sets each language's threshold by ``examples`` (text, toxic) that the model hasn't learned from."""
    sent = examples.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            output = np.clip(np.floor(sent.value.logits(texts).astype(float) * BINS), -100 * BINS, 100 * BINS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sent.value.languages.predict(texts)[0].astype(np.int32)), pa.array(output.astype(np.int32)),
                 part.column(part.schema.get_field_index("toxic"))], ["language", "output", "toxic"])

    counts = (examples.select("text", "toxic").mapInArrow(run, "language int, output int, toxic int")
              .groupBy("language", "output").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
              .toArrow())  # at most 200 * BINS rows per language
    found, output, toxic, clean = (np.asarray(counts[c]) for c in ("language", "output", "toxic", "clean"))
    overall = best_threshold(output, toxic, clean, 0.0)
    model.thresholds[:] = overall
    for i in range(len(model.languages.languages)):
        model.thresholds[i] = best_threshold(output[found == i], toxic[found == i], clean[found == i], overall)
    sent.unpersist()


def best_threshold(output: np.ndarray, toxic: np.ndarray, clean: np.ndarray, otherwise: float) -> float:
    """The threshold with the least shares of wrong examples of both kinds together, in the middle of the values that are equally good, from the number
    of examples of either kind at each output, in steps of 1 / BINS; ``otherwise`` where fewer than ten of either are there."""
    if min(toxic.sum(), clean.sum()) < 10:
        return otherwise
    values, at = np.unique(output, return_inverse=True)
    toxic, clean = np.bincount(at, toxic / toxic.sum()), np.bincount(at, clean / clean.sum())
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    middles = (values + 0.5) / BINS
    cuts = np.concatenate([[middles[0] - 1], (middles[1:] + middles[:-1]) / 2, [middles[-1] + 1]])
    return float(np.median(cuts[wrong <= wrong.min() + 1e-9]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", per_label: int = EXAMPLES) -> ToxicityModel:
    """Learns from every text with a label; about ``per_label`` of each label give the starting weights."""
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .filter(F.col("toxic").isin(0, 1)).groupBy("id").agg(F.max("toxic").alias("toxic")))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    aside = F.pmod(F.xxhash64("id", F.lit("aside")), F.lit(ASIDE)) == 0
    examples = stored(texts.join(stored(marked, "labels"), "id").withColumn("aside", aside), "labelled-texts")
    taught = examples.filter("not aside").drop("aside")
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}  # one row per label
    model = starting_model(languages)
    if len(sizes) < 2 or taught.select("toxic").distinct().count() < 2:
        model.out[:] = 0  # with one kind of example there is nothing to tell apart
        model.out_bias = 6.0 if sizes.get(1, 0) > sizes.get(0, 0) else -6.0
        return model
    share = sizes[1] / sum(sizes.values())
    # The first examples, about 2 * per_label texts, come as Arrow data, which takes little more than the text.
    first = sample_by(taught, "toxic", per_label, "id").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    toxic = np.asarray(first["toxic"]).astype(np.int64)
    progress = train(model, first["text"].combine_chunks().cast(pa.string()), toxic, share if not len(toxic) else toxic.mean(), 600, min_texts=MIN_TEXTS)
    for _ in range(ROUNDS):
        train_on_all(model, progress, taught, share, -(-sum(sizes.values()) // GROUP_TEXTS))
    calibrate(model, examples.filter("aside"))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, ``score`` (0 to 1) and ``predicted`` int."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            score = sent.value.score(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                ["id", "score", "predicted"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def keep_harmless(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows whose text scores under THRESHOLD, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part, texts in text_slices(batches, text_col, SLICE_BYTES):
            yield part.filter(pa.array(sent.value.score(texts) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
