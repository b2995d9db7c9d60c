"""A Merkle manifest of a table: one digest that stands for all rows, and a proof for each row.

Rows are put in trees, one per group; the trees' roots, in the order of their groups, form one more tree, whose
root is the manifest's. A node is the SHA-256, in hexadecimal, of its one or two children's digests one after
the other. At the end of a level with an odd number of nodes the last one has a parent of its own. A tree of one
node is that node.

Each builder takes an aligned run of 2**BUILDER_BITS consecutive nodes and appends every node of their subtree to
a log as soon as its children are complete, which is postorder. Where a node lies in the log follows from the
number of leaves before it and from the size of its own subtree, so the siblings that prove a leaf are read by
their places, without searching or hashing again. The builders' topmost nodes are the next builders' leaves; with
runs of 4,096 three rounds are enough for 68 billion rows.

Rows are numbered by a range partitioning of the whole table, so a group that holds most rows is cut like any
other. A null group is a group of its own, before all others. Rows that are equal in group and order are ordered
by their digests; if those are equal too, they are interchangeable. An empty table has no rows in the result.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUILDER_BITS = 12
DIGEST = 64  # hexadecimal digits
TOP = "top"


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: of each value '-' if it is null, else its bytes' number, a colon and its text."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def digest(data: bytes) -> bytes:
    return sha256(data).hexdigest().encode()


def levels(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return (leaves - 1).bit_length()


def complete_before(leaves: int) -> int:
    """Nodes that are complete once so many leaves are: full pairs on every level."""
    return 2 * leaves - leaves.bit_count()


def subtree_size(leaves: int, level: int) -> int:
    """Nodes below and with a node on ``level`` that covers so many leaves, full or not."""
    return sum(-(-leaves >> i) for i in range(level + 1))


def place(level: int, index: int, leaves: int) -> int:
    """Where the log of ``leaves`` leaves holds the node at ``index`` on ``level``."""
    before = index << level
    return complete_before(before) + subtree_size(min(1 << level, leaves - before), level) - 1


def build_log(leaves: list[bytes], height: int) -> bytes:
    """The digests of all nodes up to ``height`` levels above the leaves, in the order in which they are complete."""
    log: list[bytes] = []
    open_nodes: list[list[bytes]] = [[] for _ in range(height + 1)]

    def append(node: bytes, level: int) -> None:
        log.append(node)
        if level < height:
            open_nodes[level].append(node)
            if len(open_nodes[level]) == 2:
                close(level)

    def close(level: int) -> None:
        children, open_nodes[level] = open_nodes[level], []
        append(digest(b"".join(children)), level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(height):
        if open_nodes[level]:
            close(level)
    return b"".join(log)


def siblings(log: bytes, index: int, leaves: int, height: int) -> tuple[bytes, bytes]:
    """The siblings on the way from a leaf to the top, and for each level whether there is one and on which
    side: 'l', 'r' or '-'."""
    found, sides = [], []
    for level in range(height):
        beside = index ^ 1
        if beside << level < leaves:
            at = place(level, beside, leaves) * DIGEST
            found.append(log[at:at + DIGEST])
            sides.append(b"l" if beside < index else b"r")
        else:
            sides.append(b"-")
        index >>= 1
    return b"".join(found), b"".join(sides)


def fold(leaf: bytes, proof: bytes, sides: bytes) -> bytes:
    """The root that a leaf and its proof lead to."""
    at = 0
    for side in sides:
        beside = b"" if side == ord("-") else proof[at:at + DIGEST]
        at += len(beside)
        leaf = digest(beside + leaf if side == ord("l") else leaf + beside)
    return leaf


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position``, counted from 0 in each ``tree`` by ``order``, and ``total``, the tree's nodes. Nodes are
    sorted by range partitions; only one row for each partition and tree is counted on."""
    first = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    at = first.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint()
    parts = at.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_n").over(Window.partitionBy("tree")).alias("total"))
    return (at.join(parts, ["tree", "_part"])
            .withColumn("position", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_first", "_before"))


def _with_builders(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("builder", F.shiftright("position", BUILDER_BITS))


def _logs(nodes: DataFrame) -> DataFrame:
    """One row per builder: ``tree``, ``builder``, ``builders`` (of the tree), ``leaves``, ``height``, ``log`` and its
    last node ``digest``."""
    narrow = nodes.select("tree", "builder", "position", "digest", "total")

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        leaves = [d.encode() for d in rows["digest"].to_pylist()]
        builders = -(-rows["total"][0].as_py() >> BUILDER_BITS)
        height = BUILDER_BITS if builders > 1 else levels(len(leaves))
        log = build_log(leaves, height)
        return pa.table({"tree": rows["tree"][:1], "builder": rows["builder"][:1], "builders": [builders], "leaves": [len(leaves)],
                         "height": [height], "log": pa.array([log], pa.binary()), "digest": [log[-DIGEST:].decode()]})

    return narrow.groupBy("tree", "builder").applyInArrow(
        run, "tree string, builder bigint, builders bigint, leaves bigint, height bigint, log binary, digest string")


def _proofs(nodes: DataFrame, logs: DataFrame, schema: str, use) -> DataFrame:
    """Calls ``use`` with the nodes of each builder, their siblings and sides up to the manifest's root, and the
    builder's row of ``logs``, which also holds ``proof`` and ``sides`` of each builder's topmost node."""

    def run(rows: pa.Table, log: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        one = log.to_pylist()[0]
        proofs, sides = [], []
        for position in rows["position"].to_pylist():
            found, found_sides = siblings(one["log"], position & ((1 << BUILDER_BITS) - 1), one["leaves"], one["height"])
            proofs.append(found + one["proof"])
            sides.append(found_sides + one["sides"])
        return use(rows, proofs, sides, one)

    return nodes.groupBy("tree", "builder").cogroup(logs.groupBy("tree", "builder")).applyInArrow(run, schema)


def _proved(rows: pa.Table, proofs: list[bytes], sides: list[bytes], log: dict) -> pa.Table:
    return pa.table({"tree": rows["tree"], "position": rows["position"], "proof": pa.array(proofs, pa.binary()),
                     "sides": pa.array(sides, pa.binary())})


def _rounds(nodes: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """The nodes and logs of each round of builders, and the roots of all trees."""
    rounds = []
    nodes = _with_builders(nodes)
    while True:
        logs = _logs(nodes).checkpoint()
        rounds.append((nodes, logs))
        if not logs.agg(F.max("builder")).first()[0]:
            return rounds, logs.select("tree", "digest")
        nodes = _with_builders(logs.select("tree", F.col("builder").alias("position"), "digest", F.col("builders").alias("total")))


def _top_proofs(rounds: list[tuple[DataFrame, DataFrame]], proofs_of_roots: DataFrame) -> DataFrame:
    """The first round's logs with the proofs of their topmost nodes, found from the last round down."""
    above = proofs_of_roots.withColumn("builder", F.lit(0).cast("bigint"))
    for nodes, logs in reversed(rounds[1:]):
        above = _proofs(nodes.select("tree", "builder", "position"), logs.join(above, ["tree", "builder"]),
                        "tree string, position bigint, proof binary, sides binary", _proved)
        above = above.select("tree", F.col("position").alias("builder"), "proof", "sides")
    return rounds[0][1].join(above, ["tree", "builder"])


def prove_rows(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """A row for each row of ``leaves``, which has the columns ``group``, ``order``, ``leaf`` (a digest) and ``shown``
    (the digest to check, mostly the same): ``order``, ``leaf``, ``subroot`` (of its group's tree), ``root``,
    ``proof_sha256`` (of all siblings up to the root), ``folded_root`` (from ``shown`` and the siblings) and ``verified``."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = numbered(leaves.select(tree.alias("tree"), F.col(order).alias("id"), F.col("leaf").alias("digest"), "shown"),
                     ["id", "digest"])
    rounds, roots = _rounds(nodes)
    tops = numbered(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("of"), "digest"), ["of"]).checkpoint()
    top_rounds, top_roots = _rounds(tops)
    none = top_roots.select("tree", F.lit(b"").alias("proof"), F.lit(b"").alias("sides"))
    proved = _proofs(_with_builders(tops), _top_proofs(top_rounds, none),
                     "tree string, position bigint, proof binary, sides binary", _proved)
    of_roots = (proved.join(tops, ["tree", "position"]).join(top_roots.select("tree", F.col("digest").alias("root")), "tree")
                .select(F.col("of").alias("tree"), "proof", "sides", F.col("digest").alias("subroot"), "root").checkpoint())
    logs = _top_proofs(rounds, of_roots.select("tree", "proof", "sides")).join(of_roots.select("tree", "subroot", "root"), "tree")

    def folded(rows: pa.Table, proofs: list[bytes], sides: list[bytes], log: dict) -> pa.Table:
        ends = [fold(s.encode(), p, w).decode() for s, p, w in zip(rows["shown"].to_pylist(), proofs, sides)]
        return pa.table({"id": rows["id"], "leaf": rows["digest"], "subroot": [log["subroot"]] * len(ends), "root": [log["root"]] * len(ends),
                         "proof_sha256": [digest(p).decode() for p in proofs], "folded_root": ends})

    kind = nodes.schema["id"].dataType.simpleString()
    found = _proofs(_with_builders(nodes), logs.drop("digest"),
                    f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string", folded)
    return found.select(
        F.col("id").alias(order), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
