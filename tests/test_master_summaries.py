"""Summaries kept up to date with each append, and reading only what may hold a load's deliveries.

All readings and IDs are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from edaphic.session import run_folder
from edaphic.sources import master as MS
from edaphic.sources import summaries
from edaphic.sources.tables import MASTER_ROWS

QUANTILES = {"low": 0.01, "middle": 0.5, "high": 0.99}


def _rows(spark, values, deliveries=("d1",)):
    given = {"ParameterDataset": F.when(F.col("i") % 4 == 0, "SAR").otherwise("pH"), "UnitDataset": F.lit("none"),
             "Min": F.col("value"), "YearSampled": F.lit(2024), "row_idx": F.col("i"), "block_no": F.lit(1), "col_idx": F.lit(1),
             "delivery_id": F.element_at(F.array(*map(F.lit, deliveries)), (F.col("i") % len(deliveries) + 1).cast("int"))}
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, value double")
    return table.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MASTER_ROWS.fields])


def test_updates_give_the_quantiles_of_all_rows_but_read_only_new_ones(spark):
    rng = np.random.default_rng(3)
    out = run_folder(spark, "summaries")
    loads = [rng.lognormal(size=6000).tolist() + [None, -999.0, float("nan")], rng.normal(50, 1, 3000).tolist(), [7.0] * 4000]
    last = 0
    for n, values in enumerate(loads):
        # Each load stands in a table of its own, so an update can't have read the earlier ones.
        MS.write_master(MS.with_result_ids(_rows(spark, values), last), f"{out}/master{n}")
        last = MS.max_result_id(MS.read_master(spark, f"{out}/master{n}"))
        summary = summaries.update_summary(spark, f"{out}/master{n}", f"{out}/summary")
    found = {r.ParameterDataset: r for r in summaries.summary_quantiles(summary, QUANTILES).collect()}
    for name, part in (("SAR", lambda i: i % 4 == 0), ("pH", lambda i: i % 4 != 0)):
        own = np.sort([v for values in loads for i, v in enumerate(values) if part(i) and v not in (None, -999.0) and v == v])
        assert found[name].n == len(own)
        for column, q in QUANTILES.items():
            value = found[name][column]
            assert np.searchsorted(own, value, "left") - 0.01 * len(own) <= q * len(own) <= np.searchsorted(own, value, "right") + 0.01 * len(own)
    version = summaries.latest_version(spark, f"{out}/summary")
    assert summaries.update_summary(spark, f"{out}/master2", f"{out}/summary").count() == 2
    assert summaries.latest_version(spark, f"{out}/summary") == version


def test_a_table_without_rows_has_no_summary(spark):
    out = run_folder(spark, "summaries")
    MS.write_master(MS.with_result_ids(_rows(spark, []), 0), f"{out}/master")
    assert summaries.update_summary(spark, f"{out}/master", f"{out}/summary") is None


@pytest.mark.parametrize("few", [200, 0])
def test_loaded_rows_are_skipped_however_many_deliveries_come(spark, monkeypatch, few):
    monkeypatch.setattr(MS, "FEW_DELIVERIES", few)
    path = f"{run_folder(spark, 'skip')}/master"
    MS.append_batch(spark, _rows(spark, [1.0] * 900, ("d1", "d3")), path)
    MS.append_batch(spark, _rows(spark, [1.0] * 50, ("d2",)), path)
    existing = MS.read_master(spark, path)
    new = _rows(spark, [1.0] * 60, ("d2",))
    held = MS.of_deliveries(existing, new)
    assert len(held.select("delivery_id").collect()) == (50 if few else 950)
    assert MS.skip_loaded(new, held).count() == 10
    assert MS.of_deliveries(existing, new.limit(0)).count() == 0


def test_files_without_a_delivery_are_not_read(spark):
    path = f"{run_folder(spark, 'skip')}/master"
    MS.append_batch(spark, _rows(spark, [1.0] * 900, ("d1", "d3")), path)
    MS.append_batch(spark, _rows(spark, [1.0] * 50, ("d2",)), path)
    held = MS.of_deliveries(MS.read_master(spark, path), _rows(spark, [1.0], ("d2",))).select("row_idx")
    held.collect()
    scan = held._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 50


def test_master_files_are_packed_tightly(spark):
    path = f"{run_folder(spark, 'packed')}/master"
    MS.append_batch(spark, _rows(spark, [1.0, 2.0]), path)
    files = MS.read_master(spark, path).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
