"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of a text's shingles, so
texts that share most shingles differ in few bits. Documents with equal fingerprints are one node. Nodes
within ``max_distance`` bits of each other are linked, and a document belongs to the component of
everything that links reach.

Links are searched in shards. The 64 bits are cut into blocks, two more than may differ. Two
fingerprints in reach of each other then agree in at least two blocks, so each pair meets in the shard of
some two blocks and their bits. A BK-tree per shard, in which a child hangs on the edge of its distance to
the parent, is searched along the edges within the radius only. A shard of many nodes is searched in cells, each a
part of its nodes against the tree of another part, so no task gets more than two parts.

A null text, like one without words, has fingerprint 0 and is linked like any other. Repeated rows have
equal fingerprints. Columns other than the id and the text are not read.
"""

from __future__ import annotations

from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edaphic.llm.batches import text_slices
from edaphic.operators.components import component_labels

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
PART_NODES = 128


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words joined by a space, or of all words where there are fewer."""
    parts = text.split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    spans = map(slice, starts, [e - 1 for e in ends[min(words, len(parts)) - 1:]])
    return np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The bits that are set in over half of the shingle hashes."""
    hashes = shingle_hashes(text, words)
    if not len(hashes):
        return 0
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[first:first + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: the id column and ``fingerprint`` long, its 64 bits."""

    def run(batches):
        for part, texts in text_slices(batches):
            lowered = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t, words) for t in lowered], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


class BkTree:
    """Fingerprints as a tree; a child's edge is its distance to the parent."""

    def __init__(self, values: list[int]):
        self.root, self.children = values[0], {values[0]: {}}
        for value in values[1:]:
            at = self.root
            while (edge := (at ^ value).bit_count()) in self.children[at]:
                at = self.children[at][edge]
            if edge:
                self.children[at][edge] = value
                self.children[value] = {}

    def within(self, value: int, radius: int) -> list[int]:
        """The tree's fingerprints at most ``radius`` bits from ``value``."""
        found, waiting = [], [self.root]
        while waiting:
            at = waiting.pop()
            distance = (at ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            children = self.children[at]
            waiting += [children[e] for e in range(max(1, distance - radius), distance + radius + 1) if e in children]
        return found


def _shards(node: Column, max_distance: int) -> Column:
    """The shards of a fingerprint: each choice of two blocks with the bits that it has there."""
    n = max_distance + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    return F.array(*[F.struct(F.lit(i).alias("blocks"), node.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
                     for i, (a, b) in enumerate(combinations(masks, 2))])


def links(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints in ``node`` that are at most ``max_distance`` apart."""

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        tree = BkTree([v & (2**64 - 1) for v in cell.node[cell.in_tree].tolist()] or [0])
        asked = cell.node[cell.asks].tolist()
        if not cell.in_tree.any():
            asked = []
        pairs = [(v, f) for v in asked for f in tree.within(v & (2**64 - 1), max_distance)]
        a = np.array([v for v, _ in pairs], np.int64)
        b = np.array([f for _, f in pairs], np.uint64).view(np.int64)
        return pd.DataFrame({"a": a, "b": b})[a != b]

    sharded = nodes.select("node", F.inline(_shards(F.col("node"), max_distance)))
    sizes = sharded.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / PART_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # The cell (i, j) with i <= j searches part j in the tree of part i.
    cells = (sharded.join(sizes, ["blocks", "bits"]).withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("blocks", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node",
                     (F.col("own") <= F.col("other")).alias("in_tree"), (F.col("own") >= F.col("other")).alias("asks")))
    return cells.groupBy("blocks", "bits", "i", "j").applyInPandas(
        lambda cell: search(cell), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, ``fingerprint`` long and ``component_id``, the least id of
    the documents that links reach, itself included."""
    marked = fingerprints(docs, words, id_col, text_col).checkpoint()
    nodes = marked.groupBy(F.col("fingerprint").alias("node")).agg(F.min(id_col).alias("first_id")).checkpoint()
    labels = component_labels(links(nodes, max_distance))
    grouped = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(least, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return marked.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the least id stays. Rows
    that share an id count as one document; rows without an id stay."""
    named = docs.filter(F.col(id_col).isNotNull())
    found = near_duplicates(named, words, max_distance, id_col, text_col)
    kept = found.filter(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return (named.join(kept, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col])
            .unionByName(docs.filter(F.col(id_col).isNull())))
