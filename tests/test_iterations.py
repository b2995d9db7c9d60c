"""Searches that repeat until they are done: long chains of blocks and of linked nodes, stopped loads."""

import pytest
from pyspark.sql import functions as F

from edaphic.operators import blocks
from edaphic.operators.components import component_labels
from edaphic.operators.identities import sample_identity_groups
from edaphic.operators.master_stats import distinct_samples
from edaphic.session import run_folder
from edaphic.sources import master as MS
from edaphic.sources.tables import SoilTables


@pytest.mark.parametrize("folded", [blocks.FOLDED_CANDIDATES, 0])
def test_forty_blocks_that_share_an_anchor(spark, monkeypatch, folded):
    monkeypatch.setattr(blocks, "FOLDED_CANDIDATES", folded)
    rows = [3 + 5 * i for i in range(40)]
    layout = spark.createDataFrame([("d", i + 1, i + 1, 4) for i in range(41)],
                                   "delivery_id string, block_no int, block_ord int, n_rows int")
    cands = spark.createDataFrame([("d", i + 1, r) for i in range(41) for r in rows],
                                  "delivery_id string, block_no int, row_idx int")
    found = {r.block_no: (r.anchor_row, r.end_row) for r in blocks.locate_chained(layout, cands).collect()}
    assert found == {i + 1: (r, r + 3) for i, r in enumerate(rows)} | {41: (None, None)}


@pytest.mark.parametrize("folded", [blocks.FOLDED_CANDIDATES, 0])
def test_blocks_after_a_missing_one_are_missing(spark, monkeypatch, folded):
    monkeypatch.setattr(blocks, "FOLDED_CANDIDATES", folded)
    layout = spark.createDataFrame([("d", 1, 1, 10), ("d", 2, 2, 5), ("d", 3, 3, 5)],
                                   "delivery_id string, block_no int, block_ord int, n_rows int")
    cands = spark.createDataFrame([("d", 1, 4), ("d", 2, 13), ("d", 3, 30)],
                                  "delivery_id string, block_no int, row_idx int")
    found = {r.block_no: r.anchor_row for r in blocks.locate_chained(layout, cands).collect()}
    assert found == {1: 4, 2: None, 3: None}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 70)] + [(5, i) for i in range(100, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 71)} | {5: 5} | {i: 5 for i in range(100, 130)}
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


def test_identities_take_the_least_text_of_both_kinds(spark):
    roster = spark.createDataFrame([("L2", "B"), ("L1", "B"), ("L1", "A"), ("X", "X")], "lab_id string, sample_id string")
    found = {(r.node, r.node_kind): r.group_id for r in sample_identity_groups(roster).collect()}
    assert found == {("L2", "lab"): "A", ("L1", "lab"): "A", ("A", "sample"): "A", ("B", "sample"): "A",
                     ("X", "lab"): "X", ("X", "sample"): "X"}


def test_distinct_samples_are_exact_in_every_group(spark):
    rows = spark.range(2000 * 40).select(
        F.concat(F.lit("S"), F.col("id") % 2000).alias("SiteName"), F.lit(2020).alias("YearSampled"),
        F.concat(F.lit("E"), F.floor(F.col("id") / 2000)).alias("EventName"))
    assert distinct_samples(rows.union(rows)).filter("events != 40").count() == 0


def test_a_load_that_stops_while_it_records_progress(spark, sf_small):
    existing = SoilTables(spark, sf_small).soil_dataset.limit(50).checkpoint()
    rows = existing.withColumn("delivery_id", F.concat(F.lit("new-"), F.col("row_idx") % 4)).checkpoint()
    deliveries = rows.select("delivery_id").distinct()
    load = MS.ResumableLoad(spark, run_folder(spark, "test-stop"))
    load.start(existing)
    # What a stop leaves behind: the data of a batch, and the progress of one delivery of it.
    MS.write_master(MS.with_result_ids(rows, 10**9), f"{load.root}/batches/batch_id=first")
    deliveries.orderBy("delivery_id").limit(1).withColumn("batch_id", F.lit("first")).write.parquet(load.progress_path)
    load.run(rows, deliveries)
    counts = {r.delivery_id: r["count"] for r in load.table().groupBy("delivery_id").count().collect()}
    expected = {r.delivery_id: r["count"] for r in existing.union(rows).groupBy("delivery_id").count().collect()}
    assert counts == expected
