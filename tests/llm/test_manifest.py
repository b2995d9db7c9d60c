"""The manifest against a tree that is built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from edaphic.llm import manifest


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """The root, and each leaf's siblings from its own level to the top with its place among them."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, spot in enumerate(spots):
            run = nodes[spot // 2 * 2:spot // 2 * 2 + 2]
            paths[i].append((run[:spot % 2], run[spot % 2 + 1:]))
            spots[i] = spot // 2
        nodes = [_h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("leaves, height", [(1, 0), (2, 1), (3, 2), (7, 3), (13, 4), (5, 6), (16, 4)])
def test_places_in_the_log_follow_from_sizes(leaves, height):
    level = [_h(str(i)).encode() for i in range(leaves)]
    log = manifest.build_log(level, height)
    for up in range(height + 1):
        for i, node in enumerate(level):
            at = manifest.place(up, i, leaves) * manifest.DIGEST
            assert log[at:at + manifest.DIGEST] == node
        level = [manifest.digest(b"".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    assert len(log) == manifest.subtree_size(leaves, height) * manifest.DIGEST


@pytest.mark.parametrize("bits", [12, 2])
def test_proofs_equal_those_of_a_tree_built_level_by_level(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "BUILDER_BITS", bits)
    langs = [None, "en", "de", "é", "", "z"]
    rows = [(i * 3 % 101, langs[0 if i == 50 else 1 if i < 70 else 2 + i % 3], f"text {i} é" if i % 9 else None, i) for i in range(100)]
    rows.append((500, "z", "", None))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root int").repartition(5)
    leaf = manifest.row_digest("doc_id", "lang", "text")
    shown = F.when(F.col("doc_id") % 7 == 0, manifest.row_digest("doc_id", "lang", F.lit("changed"))).otherwise(leaf)
    found = {r.doc_id: r for r in manifest.prove_rows(docs.withColumn("leaf", leaf).withColumn("shown", shown), "lang", "doc_id").collect()}
    digests = {r[0]: _h(*map(_field, r[:3])) for r in rows}
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted(r[0] for r in rows if r[1] == g) for g in groups]
    trees = [_tree([digests[i] for i in ids]) for ids in members]
    root, tops = _tree([t[0] for t in trees])
    assert len(found) == len(rows)
    for ids, (subroot, paths), top in zip(members, trees, tops):
        for i, path in zip(ids, paths):
            node = digests[i] if i % 7 else _h(*map(_field, [i, next(r[1] for r in rows if r[0] == i), "changed"]))
            for before, after in path + top:
                node = _h(*before, node, *after)
            siblings = _h(*[s for before, after in path + top for s in before + after])
            row = found[i]
            assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (digests[i], subroot, root, siblings)
            assert row.folded_root == node and row.verified == (node == root) == bool(i % 7)


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, lang string")
    rows = docs.withColumn("leaf", manifest.row_digest("doc_id", "lang")).withColumn("shown", F.col("leaf"))
    found = manifest.prove_rows(rows, "lang", "doc_id").collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert manifest.prove_rows(rows.limit(0), "lang", "doc_id").count() == 0
