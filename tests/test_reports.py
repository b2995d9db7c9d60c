"""Reports, reviewed and three-block loads, and master-table jobs against values worked out by hand.

Every ID, reading and date here is made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edaphic.operators import blocks as BL
from edaphic.operators import models as MD
from edaphic.operators import readings as RD
from edaphic.operators import samples as SM
from edaphic.plans.load import SoilLoad
from edaphic.session import run_folder
from edaphic.sources import master as MS
from edaphic.sources import sheets as SH
from edaphic.sources.tables import TABLE_SCHEMAS, SoilTables
from edaphic.streaming import loads as SL
from tests import fixtures

D1, D2, D3 = "edd-2024-000-000001", "edd-2024-000-000002", "edd-2021-000-000003"
THREE, REVIEWED = "edd-2023-000-000004", "edd-2022-000-000005"
HEADER = ["Lab #", "Sample ID", "Result"]
THREE_ROWS = [HEADER, ["T1", "ABCD_002_20240705_CM", "6.0"], HEADER, ["T1", "ABCD_002_20240705_CM", "1.5"],
              HEADER, ["T1", "ABCD_002_20240705_CM", "Loam"]]
REVIEWED_ROWS = [["V1", "ABCD_001_20240704_CM", "< 0.5"], ["V2", "ABCD_099_20220101_CM", "7.5"],
                 ["V3", "ABCD_003_20240706_CM", "8.5"], ["V10", "ABCD_001_20240704_CM", "9.5"]]
SHEETS = fixtures.SHEETS + fixtures._sheet(THREE, THREE_ROWS) + fixtures._sheet(REVIEWED, REVIEWED_ROWS)
LAYOUTS = [*fixtures.LAYOUTS,
           *(fixtures._layout(THREE, i, "three_block", 1, "T1", 1, [name], i == 2, "*")
             for i, name in enumerate(["pH (1:1)", "SAR", "Texture_Class"], 1)),
           fixtures._layout(REVIEWED, 1, "reviewed", 1, "V1", 3, ["pH (1:1)"], True, "*")]
CORRECTIONS = [*fixtures.CORRECTIONS, (REVIEWED, "VCSS", "V3", "ABCD_003_20240706_CM", "CORRECTED", "ABCD_777",
                                       dt.datetime(2022, 5, 1))]


@pytest.fixture(scope="module")
def load(spark):
    return SoilLoad(fixtures.tables(spark, lab_sheets=SHEETS, sheet_layouts=LAYOUTS, metadata_corrections=CORRECTIONS))


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_three_block_delivery_loads(load):
    rows = load.style_load("three_block")
    assert _rows(rows, "block_no", "row_idx", "Value", "Min", "EventName") == [
        (1, 1, "6.0", 6.0, "ABCD_002_20240705"), (2, 3, "1.5", 1.5, "ABCD_002_20240705"),
        (3, 5, "Loam", -999.0, "ABCD_002_20240705")]


def test_reviewed_delivery_loads_corrected_and_unresolved_samples(load):
    assert _rows(load.style_load("reviewed"), "Value", "EventName", "SiteName", "YearSampled") == [
        ("7.5", "TBD", "ABCD_099", None), ("8.5", "CORRECTED", "ABCD_777", 2022)]
    assert _rows(load.nondetect_load(), "delivery_id", "row_idx", "Value", "DataFlag", "Min", "EventName") == [
        (REVIEWED, 0, "0.5", "<", None, "ABCD_001_20240704")]
    assert _rows(load.unresolved, "delivery_id", "SampleName_Lab") == [(REVIEWED, "V2")]


def test_readings_before_the_first_refused_one(load):
    rows = load.until_first_error(load.candidate_rows(load.metadata)).filter(F.col("delivery_id") != D3)
    assert _rows(rows, "delivery_id", "block_no", "Value") == [
        (THREE, 1, "6.0"), (THREE, 2, "1.5"), (THREE, 3, "Loam"), (D1, 1, "6.5"), (D1, 2, "1.2")]


def test_rows_behind_a_first_error_are_left_out_before_samples_are_joined(spark, load, sf_small):
    for each in (load, SoilLoad(SoilTables(spark, sf_small))):
        candidates = each.candidate_rows(each.metadata)
        assert Counter(each.loaded_until_first_error().collect()) == Counter(each.until_first_error(candidates).collect()) != Counter()
        report = each.first_error_report().select("delivery_id", "block_no", F.struct("col_idx", "row_idx").alias("first_bad"))
        assert Counter(report.collect()) == Counter(each.first_errors(candidates).collect()) != Counter()
        rows = each.rows_to_first_error.select("first_bad", "row_idx", F.posexplode("readings").alias("i", "value")).filter("value is not null")
        assert rows.filter(F.struct((F.col("i") + 2).alias("col_idx"), "row_idx") > F.col("first_bad")).isEmpty()


def test_parameter_counts_and_refused_readings(spark, load):
    counts = load.parameter_counts.filter(F.col("delivery_id").isin(D1, THREE))
    assert _rows(counts, "delivery_id", "ParameterRaw", "n_readings") == [
        (THREE, "SAR", 1), (THREE, "Texture_Class", 1), (THREE, "pH (1:1)", 1),
        (D1, "Lime_Class", 2), (D1, "SAR", 4), (D1, "pH (1:1)", 2)]
    without_sar = [r for r in fixtures.CROSSWALK if r[0] != "SAR"]
    labels = RD.crosswalk_labels(spark.createDataFrame(without_sar, TABLE_SCHEMAS["name_unit_crosswalk"]))
    assert _rows(RD.unmapped_parameters(counts, labels), "delivery_id", "ParameterRaw", "n_readings") == [
        (THREE, "SAR", 1), (D1, "SAR", 4)]
    assert _rows(load.reject_reasons(), "delivery_id", "ParameterRaw", "n_rejected") == [
        (D3, "pH", 1), (REVIEWED, "pH (1:1)", 1), (D1, "SAR", 1), (D1, "pH (1:1)", 1)]


def test_audit_totals(load):
    totals = load.audit_totals(load.audit_records()).filter(F.col("delivery_id") != D3)
    # Two lab IDs share a sample in D1, so each of its readings is considered twice.
    assert _rows(totals, "delivery_id", "outcome", "n") == [
        (REVIEWED, "held_back", 3), (THREE, "loaded", 3), (D1, "loaded", 6), (D1, "nodata", 2), (D1, "rejected", 4),
        (D2, "held_back", 2)]


def test_blocks_whose_declared_rows_do_not_fit(load):
    found = BL.row_count_mismatch(load.current, load.located_layouts, load.extracted)
    assert _rows(found, "delivery_id", "block_no", "declared", "taken", "lab_rows", "trailing") == [
        (REVIEWED, 1, 3, 3, 3, 1), (D2, 1, 1, 1, 1, 1)]


def test_sample_reports(load):
    several = SM.samples_under_several_lab_ids(load.roster)
    assert _rows(several, "delivery_id", "sample_id", "lab_ids", "n_lab_ids") == [
        (D3, "ABCD_003_20240706_CM", ["R1", "R3"], 2), (D1, "ABCD_002_20240705_CM", ["L2", "L3"], 2)]
    rates = SM.event_match_rate_by_year(load.metadata).filter("delivery_year > '2021'")
    assert _rows(rates, "delivery_year", "Protocol", "samples", "share") == [
        ("2022", "TBD", 1, 1 / 3), ("2022", "VCSS", 2, 2 / 3), ("2023", "VCSS", 1, 1.0),
        ("2024", "VCSS", 3, 0.75), ("2024", "WEI", 1, 0.25)]
    assert _rows(SM.late_deliveries(load.current, load.metadata, days=187), "delivery_id", "lag_days") == [
        (REVIEWED, 188), (THREE, 189), (D1, 189)]


def test_metadata_exported_for_review_reads_back(spark, load):
    written = MS.export_for_review(spark, load.metadata, f"{run_folder(spark, 'test-review')}/metadata")
    columns = ["delivery_id", "SampleName_Lab", "SampleName_Field", "Protocol", "SiteName", "EventName", "StartDate"]
    assert _rows(written, *columns) == _rows(load.metadata, *columns)
    assert _rows(written.filter("needs_review"), "SampleName_Lab") == [("V2",)]


def test_changed_cells_of_a_delivery_sent_again(spark):
    day = dt.timedelta(days=1)
    sheets = (fixtures._sheet("edd-a", [["x"]], fixtures.T0 - 2 * day)
              + fixtures._sheet("edd-a", [["a", "b"], ["c", "e"]], fixtures.T0 - day)
              + fixtures._sheet("edd-a", [["a", "B", "n"], ["c"], ["d"]]) + fixtures._sheet("edd-b", [["once"]]))
    changes = SH.resent_delivery_changes(spark.createDataFrame(sheets, TABLE_SCHEMAS["lab_sheets"]))
    assert _rows(changes, "row_idx", "cell_idx", "old_value", "new_value") == [
        (0, 2, "b", "B"), (0, 3, None, "n"), (1, 2, "e", None), (2, 1, None, "d")]
    assert {r.old_received_at for r in changes.collect()} == {fixtures.T0 - day}


def test_alerts_for_each_version_of_a_delivery(spark, load):
    alerts = SL.ViolationAlerts(load.tables, run_folder(spark, "test-alerts"))
    sheets = load.tables.lab_sheets
    new = F.col("received_at") == fixtures.T0
    alerts.process_batch(sheets.filter(~new), 0)
    alerts.process_batch(sheets.filter(new), 1)
    alerts.process_batch(sheets.filter(new), 1)  # an epoch that is run again
    first = fixtures.T0 - dt.timedelta(days=30)
    assert _rows(alerts.table(), "delivery_id", "received_at", "check_name", "n_failing") == sorted([
        (D1, first, "missing_anchor", 1), (D1, first, "orphan_reading", 2), (D2, fixtures.T0, "missing_anchor", 1),
        (D2, fixtures.T0, "orphan_reading", 2), (REVIEWED, fixtures.T0, "unresolved_event", 1)], key=repr)


def test_master_rows_are_replaced_and_copies_removed(load):
    master = MS.with_result_ids(load.load_all(), 0).checkpoint()
    lineage = ["delivery_id", "block_no", "row_idx", "col_idx"]
    again = master.withColumn("result_id", F.col("result_id") + 1000)
    kept = MS.dedupe(master.unionByName(again))
    assert _rows(kept, *lineage, "EventName") == _rows(master.select(*lineage, "EventName").distinct(), "*")
    assert kept.filter("result_id >= 1000").count() == 0

    resent = load.style_load("three_block").filter("block_no < 3").withColumn("Value", F.lit("5.5"))
    table, replaced = MS.replace_deliveries(master, resent, resent, MS.max_result_id(master))
    assert _rows(replaced, "delivery_id", "replaced_rows") == [(THREE, 3)]
    assert _rows(table.filter(F.col("delivery_id") == THREE), "block_no", "Value") == [(1, "5.5"), (2, "5.5")]
    assert table.count() == master.count() - 1 == table.select("result_id").distinct().count()


def test_implausible_readings(spark, load):
    one = MS.with_result_ids(load.style_load("three_block").filter("block_no = 1"), 0)
    history = (one.crossJoin(spark.range(20)).withColumn("row_idx", F.col("id").cast("int"))
               .withColumn("Min", 5 + F.col("id") % 5 / 10).drop("id"))
    new = one.crossJoin(spark.createDataFrame([(5.3,), (50.0,)], "v double")).withColumn("Min", F.col("v"))
    found = MD.score_readings(new, history)
    assert _rows(found, "Min", "expected_median", "implausible") == [(5.3, 5.2, False), (50.0, 5.2, True)]
