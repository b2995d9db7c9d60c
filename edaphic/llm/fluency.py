"""Fluency of documents by a word-pair language model with stupid backoff.

The corpus itself is the model. A word scores the share of its pair among the pairs that begin with the
word before it, counted in all other documents; a pair that no other document has backs off to the word's
own frequency, times BACKOFF. A document's score is the sum of the logarithms.

Every word and every pair has its own count, however rare it is. A word that makes up at least one in
FREQUENT of all words is frequent; there can be no more than FREQUENT of those, so they are broadcast with
their counts. All other words stand for themselves by a hash of 62 bits. Each document's pairs, with how
often it has them, are dealt by the rare word in them, together with that word's count, and pairs of
frequent words by the pair. So whatever a pair's score needs meets in one place, and one shuffle both counts
and scores. A pair of two rare words goes to both, each of which adds its part. Common pairs are counted
beforehand and broadcast, which spares them the shuffle, so no key of it has many rows; a sample of the
documents chooses them, but their counts cover all documents, and the choice doesn't change any score.

Words are separated by ASCII white space, in lower case and without punctuation around them. A null text
or one without words has 0 words, score 0 and no mean. Rows that share an id are scored as one document.
Columns other than the id and the text are not read.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.llm.batches import list_counts, text_slices

BACKOFF = 0.4
FREQUENT = 200_000
START = 0
AROUND = ".,;:!?\"'()[]{}<>|*#$%&"
PAIR_BITS = 20
WORD_MASK = (1 << PAIR_BITS) - 1
#: In the place of a pair's first word: the row holds what a text has scored already.
SETTLED = WORD_MASK
#: In the place of the other word: the row holds the count of the word that it is dealt by.
COUNT = np.iinfo(np.int64).min
SAMPLE = 1 / 16
#: A word takes some ten numbers while its text is scored, so less text is taken at a time than elsewhere.
SLICE_BYTES = 2_000_000
BLOCK_ROWS = 500_000


def _words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct words, negative and even, the number of each word in order, and the text
    each is in."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    coded = lists.flatten().dictionary_encode()
    trimmed = pc.utf8_trim(coded.dictionary, AROUND).dictionary_encode()
    codes = np.asarray(trimmed.indices)[np.asarray(coded.indices)] if len(coded) else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(texts)), list_counts(lists))
    real = np.asarray(pc.binary_length(trimmed.dictionary))[codes] > 0 if len(codes) else np.zeros(0, bool)
    hashes = pd.util.hash_array(trimmed.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return (hashes.view(np.int64) | COUNT) & ~1, codes[real].astype(np.int64), text[real]


def _pairs(texts: pa.StringArray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each distinct pair of each text: the text, the first word, the second and how often it is there.
    A frequent word is its place among ``frequent``, from 1; any other is its hash."""
    hashes, codes, text = _words(texts)
    at, known = _find(frequent, hashes)
    names = np.concatenate([[START], np.where(known, at + 1, hashes)])
    word = codes + 1
    before = np.where(np.diff(text, prepend=-1) != 0, 0, np.concatenate([[0], word])[:len(word)])
    key, n = np.unique((text * len(names) + before) * len(names) + word, return_counts=True)
    key, word = np.divmod(key, len(names))
    text, before = np.divmod(key, len(names))
    return text, names[before], names[word], n


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in ``ordered``, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def word_counts(source: DataFrame) -> DataFrame:
    """``word``, a hash, and ``n`` over all texts; START has the number of texts with words."""

    def run(batches):
        for _, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            hashes, codes, text = _words(texts)
            n = np.concatenate([np.bincount(codes, minlength=len(hashes)), [len(np.unique(text))]])
            word = pa.array(np.concatenate([hashes, [START]]))
            yield pa.RecordBatch.from_arrays([word, pa.array(n)], ["word", "n"]).filter(pa.array(n > 0))

    return source.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def common_pairs(source: DataFrame, frequent) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of frequent words that are common in a sample of the texts, in order, and their counts in all
    texts; ``frequent`` is the broadcast array of frequent words."""

    def sampled(batches):
        for _, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            _, before, word, n = _pairs(texts, frequent.value)
            both = (before >= 0) & (word >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(before[both] << PAIR_BITS | word[both]), pa.array(n[both])], ["pair", "n"])

    found = (source.select("text").sample(SAMPLE, seed=1).mapInArrow(sampled, "pair bigint, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")).persist())
    total = found.agg(F.sum("n")).first()[0] or 0
    chosen = found.filter(F.col("n") * FREQUENT >= total).select("pair").collect()  # at most FREQUENT rows
    found.unpersist()
    pairs = np.sort(np.array([r["pair"] for r in chosen], np.int64))
    shared = source.sparkSession.sparkContext.broadcast(pairs)

    def counted(batches):
        pairs = shared.value
        counts = np.zeros(len(pairs), np.int64)
        for _, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            _, before, word, n = _pairs(texts, frequent.value)
            both = (before >= 0) & (word >= 0)
            at, known = _find(pairs, before[both] << PAIR_BITS | word[both])
            counts += np.bincount(at[known], weights=n[both][known], minlength=len(pairs)).astype(np.int64)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["place", "n"])

    counts = np.zeros(len(pairs), np.int64)
    if len(pairs):
        rows = source.select("text").mapInArrow(counted, "place bigint, n bigint").groupBy("place").agg(F.sum("n"))
        for place, n in rows.collect():
            counts[place] = n
    return pairs, counts


def _groups(batches):
    """Tables of about BLOCK_ROWS rows from batches in the order of ``key``, with all rows of each key in one."""
    held, new = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            new += batch.num_rows
            if new < BLOCK_ROWS:
                continue
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            key = table["key"].to_numpy()
            end = len(key) if batch is None else int(np.searchsorted(key, key[-1])) if len(key) else 0
            if end:
                yield table.slice(0, end)
            held, new = table.slice(end).to_batches(), 0


def score_fluency(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: the id column, ``n_words`` long, ``log_score`` and ``mean_log_score`` double."""
    context = docs.sparkSession.sparkContext
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    words = word_counts(source).checkpoint()
    is_word = F.col("word") != START
    total = words.filter(is_word).agg(F.sum("n")).first()[0] or 0
    starts = words.filter(~is_word).agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * FREQUENT >= total
    rows = sorted(tuple(r) for r in words.filter(is_word & is_frequent).collect())  # at most FREQUENT rows
    frequent = context.broadcast(np.array([word for word, _ in rows], np.int64))
    log_count = np.log(np.maximum([starts, *(n for _, n in rows)], 1))
    backoff = float(np.log(BACKOFF) - np.log(max(total, 1)))
    tables = context.broadcast((log_count, *common_pairs(source, frequent)))

    def deal(batches):
        log_count, common, common_n = tables.value
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            text, before, word, n = _pairs(texts, frequent.value)
            n_words = np.bincount(text, weights=n, minlength=len(texts)).astype(np.int64)
            both = (before >= 0) & (word >= 0)
            pair = np.where(both, before << PAIR_BITS | word, -1)
            at, known = _find(common, pair)
            a, b, times = before[known], word[known], n[known]
            others = common_n[at[known]] - times
            score = times * np.where(others > 0, np.log(np.maximum(others, 1)) - log_count[a], log_count[b] + backoff)
            summed = np.bincount(text[known], weights=score, minlength=len(texts))
            # One row per text with what was found here, one for each other pair of frequent words, and one
            # for each rare word of a pair, whose key is odd where that word is the second.
            every, rest, first, second = np.arange(len(texts)), both & ~known, before < 0, word < 0
            column = lambda *parts: pa.array(np.concatenate(parts))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(column(every, text[rest], text[first], text[second])),
                 column(SETTLED << PAIR_BITS | every & WORD_MASK, pair[rest], before[first], word[second] | 1),
                 column(n_words, np.zeros(rest.sum(), np.int64), word[first], before[second]),
                 column(summed, n[rest], n[first], n[second]).cast(pa.float64())], ["id", "key", "other", "value"])

    def settle(batches):
        log_count = tables.value[0]
        for table in _groups(batches):
            key, other, value = (table[c].to_numpy() for c in ("key", "other", "value"))
            order = np.lexsort((other, key))
            key, other, value = key[order], other[order], value[order]
            new_key = np.diff(key, prepend=key[0] - 1) != 0
            new_pair = new_key | (np.diff(other, prepend=other[0]) != 0)
            group = np.cumsum(new_pair) - 1
            others = np.bincount(group, weights=value)[group] - value
            rare, done = key < 0, key >> PAIR_BITS == SETTLED
            second = rare & (key & 1 == 1)
            # The count of a rare word is the first row of its key.
            own = np.log(np.maximum(value[np.flatnonzero(new_key)][np.cumsum(new_key) - 1], 1))
            log_of = lambda word, where: log_count[np.where(where, word, 0)]
            log_before = np.where(rare, np.where(second, log_of(other, second & (other >= 0)), own),
                                  log_of(key >> PAIR_BITS, ~rare & ~done))
            log_word = np.where(rare, np.where(second, own, log_of(other, rare & ~second & (other >= 0))),
                                log_of(key & WORD_MASK, ~rare & ~done))
            # A pair of two rare words has a row at each: the first word's adds what the share is divided by.
            both = rare & (other < 0)
            seen = np.log(np.maximum(others, 1)) * ~(both & ~second) - log_before * ~(both & second)
            unseen = (log_word + backoff) * ~(both & ~second)
            score = np.where(done, value, value * np.where(others > 0, seen, unseen))
            real = ~(rare & (other == COUNT))
            yield from pa.table({"id": table["id"].take(pa.array(order[real])), "n_words": np.where(done, other, 0)[real],
                                 "score": score[real]}).to_batches()

    kind = source.schema["id"].dataType.simpleString()
    rare = words.filter(is_word & ~is_frequent)
    counts = rare.select(
        F.lit(None).cast(kind).alias("id"), F.explode(F.array("word", F.col("word") + 1)).alias("key"),
        F.lit(int(COUNT)).alias("other"), F.col("n").cast("double").alias("value"))
    dealt = source.mapInArrow(deal, f"id {kind}, key bigint, other bigint, value double").unionByName(counts)
    settled = (dealt.repartition("key").sortWithinPartitions("key")
               .mapInArrow(settle, f"id {kind}, n_words bigint, score double"))
    return (settled.groupBy(F.col("id").alias(id_col))
            .agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("log_score"))
            .withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0))))
