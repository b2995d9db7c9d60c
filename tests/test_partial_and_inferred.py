"""Deliveries that arrive in parts, and layouts found without a description."""

from pyspark.sql import functions as F

from edaphic.operators.inference import infer_layouts
from edaphic.plans import jobs
from edaphic.plans.load import SoilLoad
from edaphic.session import run_folder
from edaphic.sources.tables import LAB_SHEETS, SoilTables
from edaphic.streaming.loads import sheet_stream
from edaphic.streaming.partial import PartialLoads
from tests import fixtures


def _stream(spark, folder):
    return sheet_stream(spark, folder, max_files_per_trigger=1)


def test_deliveries_in_parts_and_as_a_whole_give_the_same_result(spark):
    tables = fixtures.tables(spark)
    rows = tables.lab_sheets.coalesce(1).withColumn("n", F.monotonically_increasing_id()).checkpoint()
    results = []
    for parts in (2, 1):
        folder = f"{run_folder(spark, 'test-partial')}/sheets"
        for i in range(parts):  # one row comes with every part
            part = rows.filter((F.col("n") % parts == i) | (F.col("n") == 4)).drop("n")
            part.coalesce(1).write.mode("append").parquet(folder)
        runner = PartialLoads(tables, f"{run_folder(spark, 'test-partial')}/out")
        runner.run(_stream(spark, folder))
        found = {(r.delivery_id, r.received_at): tuple(r)[2:] for r in runner.status().collect()}
        results.append((found, sorted(map(str, runner.table().collect()))))
        assert {r.delivery_id for r in runner.overdue(0).collect()} == {d for (d, _), r in found.items() if not r[3]}
        assert runner.overdue(1000).count() == 0
    assert results[0] == results[1]
    found, master = results[0]
    old, new = sorted(v for d, v in found if d == "edd-2024-000-000001")
    expected = [r for r in SoilLoad(tables).load_all().collect() if r.delivery_id == "edd-2024-000-000001"]
    assert found["edd-2024-000-000001", old] == (3, 2, 0, False, 0)
    assert found["edd-2024-000-000001", new] == (10, 2, 2, True, len(expected))
    assert found["edd-2024-000-000002", new] == (2, 2, 1, False, 0)
    assert found["edd-2021-000-000003", new][:4] == (9, 2, 1, False)  # the second block lacks R3, the range's last lab ID
    assert [r for r in master if "edd-2024-000-000001" in r] == sorted(map(str, expected))


def test_layouts_of_undescribed_sheets(spark, sf_small):
    load = SoilLoad(SoilTables(spark, sf_small))
    found = {(r.delivery_id, r.first_row): r for r in jobs.infer_sheet_layouts(spark, sf_small).collect()}
    layouts = load.located_layouts.filter("anchor_row is not null").collect()
    declared = {}
    for r in layouts:
        declared.setdefault((r.layout_style, *r.param_names), set()).add(r.delivery_id)
    known = [r for r in layouts if len(declared[(r.layout_style, *r.param_names)]) > 1]
    right = [r for r in known if (b := found.get((r.delivery_id, r.anchor_row))) and
             (b.first_col, b.anchor_lab_id, b.layout_style, b.param_names) == (r.first_col, r.anchor_lab_id, r.layout_style, r.param_names)]
    assert len(right) >= 0.95 * len(known) > 10


def test_a_deliverys_own_description_is_not_used(spark):
    # Made up: two sheets with the same header, of which only the first is described.
    rows = [(d, i, c, "s", "f", fixtures.T0) for d in ("known", "new") for i, c in enumerate(
        [["Report"], ["Lab #", "Sample ID", "pH "], [None, None, "unit"], ["A1", "X", "7"], ["Lab #", "Sample ID", "pH"], ["A2", "Y", "6"],
         ["Lab #", "Sample ID", "Ca"], ["Lab #", "Sample ID", "K"], ["A1", "X", "1"]])]
    current = spark.createDataFrame(rows, LAB_SHEETS)
    layouts = spark.createDataFrame([("known", 3, "two_block", ["pH (1:1)"])],
                                    "delivery_id string, anchor_row int, layout_style string, param_names array<string>")
    found = {(r.delivery_id, r.first_row): (r.first_col, r.anchor_lab_id, r.param_names) for r in infer_layouts(current, layouts).collect()}
    assert found == {("known", 3): (1, "A1", None), ("known", 8): (1, "A1", None), ("new", 3): (1, "A1", ["pH (1:1)"]), ("new", 8): (1, "A1", None)}
