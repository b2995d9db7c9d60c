"""Packing documents into training sequences of a fixed number of tokens.

``token_pieces`` tokenizes each document, adds its end token and cuts it into pieces of at most
``capacity`` tokens. ``pack`` places the pieces by shortest-pack-first over the histogram of their
lengths: lengths are taken longest first, and each piece goes to the fullest-to-be pattern with the most
room left; a new sequence is opened only where none has room. All sequences that hold the same lengths
form one pattern with a count, so the work on the driver depends on ``capacity`` and not on the number of
documents. Each piece then finds its sequence by its rank among the pieces of its length.

A null text is empty and consists of its end token alone. Repeated rows are packed once each. ``pack``
keeps the other columns of its input, except those named as the ones it adds; an input without rows gives none.
``pack_tokens`` ranks and places pieces without their token ids, which join their places at the end.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edaphic.llm.batches import WordTable, list_counts, text_slices, totals

CAPACITY = 4096
END_ID = 2
GROUP_ROWS = 1_000
RANK_BITS = 44
SLICE_BYTES = 4_000_000
#: In words of Latin-1 characters without an apostrophe or a special token, runs of letters and what
#: stands between them are encoded independently, whatever their case.
SIMPLE = re.compile(r"[^'<\u0100-\U0010ffff]*")
RUNS = regex.compile(r"\p{L}+|\P{L}+")


@lru_cache(maxsize=1)
def _word_table(path: str) -> WordTable:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts

    runs = WordTable(encode)

    def encode_by_run(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [RUNS.findall(w.lower()) if SIMPLE.fullmatch(w) else [w] for w in words]
        ids, lengths = runs.expand(runs.codes_of(list(chain.from_iterable(cut))))
        return ids, totals(lengths, np.fromiter(map(len, cut), np.int64, len(cut)))

    return WordTable(encode_by_run)


def _piece_table(texts: pa.StringArray, table: WordTable, capacity: int, end_id: int) -> dict[str, np.ndarray]:
    """Ids of all texts with their end ids, and for each piece its text, start and length."""
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    ids, lengths = table.expand(table.codes_of(words.flatten()))
    tokens = totals(lengths, list_counts(words)) + 1
    ends = np.cumsum(tokens)
    flat = np.full(int(ends[-1]), end_id, "<u4")
    inside = np.ones(len(flat), bool)
    inside[ends - 1] = False
    flat[inside] = ids
    pieces = -(-tokens // capacity)
    row = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(tokens[row] - start, capacity)
    return {"ids": flat, "row": row, "start": start, "length": length, "tokens": tokens[row]}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the id column, ``start`` long (tokens of its document before it), ``length``
    long, ``doc_tokens`` long and ``ids`` binary (little-endian unsigned 32-bit token ids).

    The tokenizer must drop white space, so that words are encoded independently of each other."""

    def run(batches):
        table = _word_table(tokenizer_path)
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            p = _piece_table(texts, table, capacity, end_id)
            edges = np.concatenate([[0], np.cumsum(p["length"]) * 4]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(p["row"]),
                                        [None, pa.py_buffer(edges), pa.py_buffer(p["ids"])])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(p["row"])), *(pa.array(p[c]) for c in ("start", "length", "tokens")),
                 ids], ["id", "start", "length", "doc_tokens", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        run, f"id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary").withColumnRenamed("id", id_col)


def place_lengths(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces of each length.

    Rows of (length, first rank, first sequence, offset, per sequence): the pieces of that length from
    that rank on fill consecutive sequences from that one on, at that offset, so many in each."""
    placed: list[tuple[int, int, int, int, int]] = []
    patterns: list[tuple[int, int, int]] = []  # (-room, first sequence, sequences)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        left, rank, full = histogram[length], 0, []
        while left and patterns and -patterns[0][0] >= length:
            room, first, count = heapq.heappop(patterns)
            taken = min(left, count)
            placed.append((length, rank, first, capacity + room, 1))
            full.append((room + length, first, taken))
            if taken < count:
                heapq.heappush(patterns, (room, first + taken, count - taken))
            left, rank = left - taken, rank + taken
            if not left or not patterns or -patterns[0][0] < length:
                for pattern in full:
                    heapq.heappush(patterns, pattern)
                full = []
        for per in (capacity // length, left % (capacity // length)):
            count = left // per if per else 0
            if count:
                placed.append((length, rank, sequences, 0, per))
                heapq.heappush(patterns, (per * length - capacity, sequences, count))
                sequences, left, rank = sequences + count, left - count * per, rank + count * per
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` long and ``offset`` long to pieces with ``start`` and ``length``.

    ``pieces`` is read more than once, so it should be a written table or a checkpoint. All its columns are
    sorted and sent to Python; for pieces with their token ids there is ``pack_tokens``."""
    pieces = pieces.drop("sequence_id", "offset")
    counts = pieces.groupBy("length").count().collect()  # one row per length, so capacity rows at most
    placed = place_lengths({r["length"]: r["count"] for r in counts}, capacity)
    spark = pieces.sparkSession
    groups = spark.createDataFrame([(r["length"], -(-r["count"] // GROUP_ROWS)) for r in counts],
                                   "length long, _groups long")
    placed = placed[np.lexsort((placed[:, 1], placed[:, 0]))]
    sent = spark.sparkContext.broadcast(placed)

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank, table = length.to_numpy(), rank.to_numpy(), sent.value
        keys = (table[:, 0] << RANK_BITS) + table[:, 1]
        found = table[np.searchsorted(keys, (length << RANK_BITS) + rank, side="right") - 1]
        beyond = rank - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 2] + beyond // found[:, 4],
                             "offset": found[:, 3] + beyond % found[:, 4] * length})

    # Ranks are counted within groups of about GROUP_ROWS pieces and continued from group to group, so that
    # a length which most pieces share is not ranked by one task.
    grouped = (pieces.join(F.broadcast(groups), "length")
               .withColumn("_group", F.pmod(F.xxhash64(id_col, "start"), F.col("_groups"))))
    before = (grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n"))
              .drop("_n"))
    order = [c for c, kind in pieces.dtypes if not kind.startswith(("map", "variant")) and c != "length"]
    within = Window.partitionBy("length", "_group").orderBy(id_col, "start", *order)
    ranked = (grouped.withColumn("_rank", F.row_number().over(within) - 1)
              .join(before, ["length", "_group"]))
    found = find("length", F.col("_rank") + F.col("_before"))
    return ranked.select(*pieces.columns, found.alias("_place")).select(*pieces.columns, "_place.*")


def pack_tokens(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """As ``pack``, for pieces with ``ids``, which are moved once and never sorted. ``pieces`` is read once."""
    numbered = pieces.withColumn("_piece", F.monotonically_increasing_id()).checkpoint()
    placed = pack(numbered.drop("ids"), capacity, id_col)
    found = numbered.select("_piece", "ids").join(placed.hint("shuffle_hash"), "_piece")
    return found.select(*pieces.columns, "sequence_id", "offset")


def sequences(packed: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences of packed pieces with their ``ids``: ``sequence_id``, ``n_tokens`` and
    ``ids`` binary, padded with zeros to ``capacity`` unless the length is a power of two."""
    rows = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_pieces"))
    joined = F.aggregate("_pieces", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    whole = F.expr("n_tokens & (n_tokens - 1)") == 0
    padded = F.when(whole, joined).otherwise(F.rpad(joined, F.lit(4 * capacity), F.lit(b"\0")))
    return rows.select("sequence_id", "n_tokens", padded.alias("ids"))
