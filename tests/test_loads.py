from collections import Counter

from pyspark.sql import functions as F

from edaphic.plans import jobs
from edaphic.plans.load import SoilLoad
from edaphic.operators import models as MD
from edaphic.session import rows_with_keys, run_folder
from edaphic.sources import master as MS
from edaphic.sources.sheets import current_sheet, repeated_deliveries
from edaphic.sources.tables import MASTER_ROWS, SoilTables
from edaphic.streaming import loads as SL
from tests import fixtures


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_fixture_master_rows(spark):
    load = SoilLoad(fixtures.tables(spark))
    rows = load.load_all()
    got = sorted((r.delivery_id, r.block_no, r.row_idx, r.col_idx, r.Value, r.Min) for r in rows.collect())
    d1, d3 = "edd-2024-000-000001", "edd-2021-000-000003"
    assert got == sorted([
        (d1, 1, 2, 2, "6.5", 6.5), (d1, 1, 2, 3, "Low", -999.0),
        (d1, 1, 3, 3, "High", -999.0), (d1, 1, 3, 3, "High", -999.0),
        (d1, 2, 6, 2, "1.2", 1.2), (d1, 2, 9, 2, "2.5", 2.5),
        # id_range: block 1 stops at its first refused reading ('bad' at col 2, row 2)
        (d3, 1, 1, 2, "6.1", 6.1), (d3, 1, 1, 2, "6.1", 6.1),
        (d3, 2, 6, 2, "1.0", 1.0), (d3, 2, 6, 2, "1.0", 1.0), (d3, 2, 7, 2, "2.0", 2.0),
        (d3, 2, 8, 2, "3.0", 3.0), (d3, 2, 8, 2, "3.0", 3.0)])
    reviewed_protocols = {r.Protocol for r in rows.filter(F.col("row_idx") == 9).collect()}
    assert reviewed_protocols == {"WEI"}
    held = {r.delivery_id: r.failed_checks for r in load.hold_back.collect()}
    # without block 2 the delivery has no roster, so its block-1 readings are orphans too
    assert held["edd-2024-000-000002"] == ["missing_anchor", "orphan_reading"]
    assert held["edd-2024-000-000001"] == [] and held["edd-2021-000-000003"] == []


def test_audit_balances_on_fixture(spark):
    load = SoilLoad(fixtures.tables(spark))
    rec = {r.delivery_id: r for r in load.reconciliation().collect()}
    assert all(r.balanced for r in rec.values())
    d1 = rec["edd-2024-000-000001"]
    assert (d1.cells, d1.nodata, d1.rejected, d1.orphan, d1.held_back) == (8, 1, 2, 0, 0)


def test_nondetect_load(spark):
    load = SoilLoad(fixtures.tables(spark))
    assert load.nondetect_load().count() == 0
    flagged = [r for r in load.candidate_rows(load.metadata, nondetect_flags=True).collect()
               if r.DataFlag == "<"]
    assert {(r.row_idx, r.Value) for r in flagged} == {(3, "0.5")}


def test_load_does_not_depend_on_how_input_is_split(spark, sf_small):
    tables = SoilTables(spark, sf_small)
    whole = _bag(SoilLoad(tables).load_all())
    sheets = tables.lab_sheets
    ids = sorted(r.delivery_id for r in sheets.select("delivery_id").distinct().collect())
    half = ids[: len(ids) // 2]
    parts = Counter()
    for part in (sheets.filter(F.col("delivery_id").isin(half)),
                 sheets.filter(~F.col("delivery_id").isin(half))):
        parts += _bag(SoilLoad(tables.with_table("lab_sheets", part)).load_all())
    assert parts == whole and sum(whole.values()) > 0


def test_reconciliation_balanced(spark, sf_small):
    rec = SoilLoad(SoilTables(spark, sf_small)).reconciliation().collect()
    assert rec and all(r.balanced for r in rec)


def test_skip_loaded_rerun_adds_nothing_and_resume_is_exactly_once(spark, sf_small):
    load = SoilLoad(SoilTables(spark, sf_small))
    new = load.load_all()
    out = run_folder(spark, "test-skip")
    existing = load.tables.soil_dataset
    MS.seed_master(existing, f"{out}/master")
    MS.append_batch(spark, MS.skip_loaded(new, existing), f"{out}/master")
    first = MS.read_master(spark, f"{out}/master")
    n1 = first.count()
    MS.append_batch(spark, MS.skip_loaded(new, first), f"{out}/master")
    second = MS.read_master(spark, f"{out}/master")
    assert second.count() == n1

    ok = load.current.select("delivery_id").distinct().join(load.load_held_deliveries,
                                                           "delivery_id", "left_anti")
    resumable = MS.ResumableLoad(spark, run_folder(spark, "test-resume"))
    resumable.start(existing)
    resumable.run(new, ok, n_batches=3, stop_after=1)
    resumable.run(new, ok, n_batches=3)
    cols = MASTER_ROWS.fieldNames()
    assert _bag(resumable.table().select(*cols)) == _bag(existing.select(*cols)) + _bag(new)
    ids = [r.result_id for r in resumable.table().select("result_id").collect()]
    assert len(ids) == len(set(ids))


def test_stream_equals_batch(spark, sf_small):
    tables = SoilTables(spark, sf_small)
    runner = SL.StreamingLoad(tables, run_folder(spark, "test-stream"))
    runner.run(SL.sheet_stream(spark, sf_small, "lab_sheets"))
    assert _bag(runner.table()) == _bag(SoilLoad(tables).load_all())
    again = SL.StreamingLoad(tables, runner.out)
    again.process_batch(tables.lab_sheets, 99)
    assert _bag(again.table()) == _bag(SoilLoad(tables).load_all())


def test_stream_reads_a_table_of_part_files(spark, sf_small):
    tables = SoilTables(spark, sf_small)
    folder = run_folder(spark, "test-parts")
    tables.lab_sheets.repartition(3, "delivery_id").write.parquet(f"{folder}/lab_sheets.parquet")
    assert SL.sheet_stream(spark, folder, "lab_sheets").isStreaming
    seen = []
    query = (SL.sheet_stream(spark, folder, "lab_sheets").writeStream
             .foreachBatch(lambda batch, epoch: seen.append(batch.count()))
             .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(seen) == tables.lab_sheets.count()


def test_each_load_audits_what_it_loads(spark, sf_small):
    key = ["delivery_id", "block_no", "row_idx", "col_idx"]
    load = SoilLoad(SoilTables(spark, sf_small))
    for considered, rows in ((load.considered, load.load_all()), (load.considered_nondetects, load.nondetect_load())):
        audited = load.load_audit(considered).filter("outcome = 'loaded'").select(*key).distinct()
        loaded = rows.select(*key).distinct()
        assert audited.exceptAll(loaded).count() == loaded.exceptAll(audited).count() == 0


def test_flagged_nondetects_only_add_rows(spark, sf_small):
    plain = _bag(SoilLoad(SoilTables(spark, sf_small)).load_all())
    load = SoilLoad(SoilTables(spark, sf_small), nondetect_flags=True)
    more = _bag(load.load_all())
    assert not plain - more
    position = MASTER_ROWS.fieldNames().index("DataFlag")
    ranged = {r.delivery_id for r in load.styles.filter("layout_style = 'id_range'").collect()}
    where = MASTER_ROWS.fieldNames().index("delivery_id")
    assert all(row[position] == "<" for row in more - plain if row[where] not in ranged)


def test_readings_are_neither_joined_nor_stored(spark):
    """A block row becomes about ten readings, so what needs a join is joined to the block row."""
    load = SoilLoad(fixtures.tables(spark))
    for readings in (load.with_metadata, load.considered, load.orphans):
        plan = readings._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.index("Generate")]
        assert "Join" not in above and "Repartition" not in above


def test_skipping_and_resuming_work_on_block_rows(spark):
    load = SoilLoad(fixtures.tables(spark))
    everything = load.load_all()
    loaded = everything.filter("block_no = 1 and col_idx = 2")
    fresh = load.of_rows(MS.skip_loaded(load.considered_rows, loaded))
    left = MS.skip_loaded(everything, loaded).select(*MASTER_ROWS.fieldNames())
    assert _bag(fresh) == _bag(left) != _bag(everything)
    assert not _bag(load.of_rows(MS.skip_loaded(load.considered_rows, everything)))

    resumable = MS.ResumableLoad(spark, run_folder(spark, "test-block-rows"))
    resumable.start(MS.with_result_ids(everything.limit(0), 0))
    deliveries = everything.select("delivery_id")
    resumable.run(load.considered_rows, deliveries, n_batches=2, stop_after=1, finish=load.of_rows)
    resumable.run(load.considered_rows, deliveries, n_batches=2, finish=load.of_rows)
    assert _bag(resumable.table().select(*MASTER_ROWS.fieldNames())) == _bag(everything)


def test_rows_with_keys_looks_for_either_side(spark):
    rows = spark.createDataFrame([(i, i % 5 if i else None) for i in range(20)], "id int, key int")
    for wanted in ([1], [1, 2, 3, 4], [0, 1, 2, 3, 4, 7], []):
        keys = spark.createDataFrame([(k,) for k in [*wanted, None]], "key int")
        assert {r.id for r in rows_with_keys(rows, keys, ["key"]).collect()} == {i for i in range(1, 20) if i % 5 in wanted}


def test_site_histories_score_like_a_join(spark):
    load = SoilLoad(fixtures.tables(spark))
    master = MS.with_result_ids(load.master_rows(), 0).checkpoint()
    profiles = MD.reading_profiles(master)
    with_sites = load.master_rows_with_sites(MD.site_histories(profiles[0]))
    assert _bag(MD.score_readings(with_sites, master, profiles=profiles)) == _bag(MD.score_readings(load.master_rows(), master))


def test_only_deliveries_with_repeated_rows_are_gathered(spark):
    stamp = "timestamp_ntz'2024-01-01 00:00:00'"
    sheets = spark.sql(f"""select d delivery_id, cast(r as int) row_idx, array(concat(d, r)) cells, 'S' sheet_name, 'f' source_file,
                           {stamp} received_at from values ('a', 0), ('a', 1), ('b', 0), ('b', 0), ('b', 70) t(d, r)""")
    current = current_sheet(sheets)
    assert _bag(current, ["delivery_id", "row_idx"]) == Counter({("a", 0): 1, ("a", 1): 1, ("b", 0): 1, ("b", 70): 1})
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan[:plan.index("Aggregate")]


def test_repeated_rows_are_found_from_a_number_for_each_stretch(spark):
    rows = [("a", i) for i in range(200)] + [("b", i) for i in (63, 64, 127)] + [("c", i) for i in (63, 64, 127, 63)] + [("d", 0), ("d", 128), ("d", 128)]
    found = repeated_deliveries(spark.createDataFrame(rows, "delivery_id string, row_idx int"))
    assert {r.delivery_id for r in found.collect()} == {"c", "d"}
    shuffled = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [delivery_id" in shuffled and "row_idx#" not in shuffled.split("Aggregate")[1]


def test_nothing_of_a_held_back_delivery_is_moved_but_its_audit(spark):
    load = SoilLoad(fixtures.tables(spark))
    held = load.considered.filter("delivery_id = 'edd-2024-000-000002'").collect()
    assert {(r.row_idx, r.col_idx, r.ParameterRaw, r.outcome, r.Value) for r in held} == {
        (0, 2, "pH (1:1)", "held_back", ""), (0, 3, "Lime_Class", "held_back", "")}
    assert load.loadable_rows.filter("delivery_id = 'edd-2024-000-000002'").isEmpty()
    assert _bag(load.of_rows(load.loadable_rows)) == _bag(load.load_all()) != Counter()


def test_load_of_one_style_reads_only_its_deliveries(spark):
    load = SoilLoad(fixtures.tables(spark))
    part = load.of_styles(["id_range"])
    assert {r.delivery_id for r in part.current.select("delivery_id").distinct().collect()} == {"edd-2021-000-000003"}
    assert _bag(part.load_all()) == _bag(load.style_load("id_range")) != Counter()


def test_reviewed_load_prepares_only_reviewed_deliveries(spark, sf_small, monkeypatch):
    exported = []
    monkeypatch.setattr(MS, "export_for_review", lambda spark, metadata, path: exported.append(metadata))
    jobs.load_reviewed_deliveries(spark, sf_small)
    load = SoilLoad(SoilTables(spark, sf_small))
    reviewed = load.metadata.join(load.styles.filter("layout_style = 'reviewed'"), "delivery_id", "left_semi")
    assert _bag(exported[0]) == _bag(reviewed) != Counter()
