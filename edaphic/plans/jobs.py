"""Named jobs: each takes (spark, base_dir) and returns the job's result as a DataFrame.

``base_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that write (the loads,
the master-table jobs, the review export) write under a fresh run folder beside the session's
checkpoints and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edaphic.operators import blocks as BL
from edaphic.operators import identities as ID
from edaphic.operators import inference as IN
from edaphic.operators import master_stats as ST
from edaphic.operators import models as MD
from edaphic.operators import readings as RD
from edaphic.operators import repairs as RP
from edaphic.operators import reviews as RV
from edaphic.operators import samples as SM
from edaphic.plans.load import ID_RANGE, LOAD_STYLES, REVIEWED, THREE_BLOCK, TWO_BLOCK, SoilLoad
from edaphic.session import run_folder, stored
from edaphic.streaming import loads as SL
from edaphic.streaming import partial as SP
from edaphic.sources import exports as EX
from edaphic.sources import master as MS
from edaphic.sources import sheets as SH
from edaphic.sources import summaries as SU
from edaphic.sources import workbooks as WB
from edaphic.sources.tables import SOIL_DATASET, SoilTables


def _load(spark: SparkSession, base_dir: str) -> SoilLoad:
    return SoilLoad(SoilTables(spark, base_dir))


def _readings(df: DataFrame) -> DataFrame:
    return df.select("delivery_id", "block_no", "row_idx", "col_idx", "sample_id", "ParameterRaw",
                     "Value")


# -- sheets -----------------------------------------------------------------------------------------
def ingest_lab_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every delivery; rows lacking required fields and superseded versions are
    written beside the result."""
    tables = SoilTables(spark, base_dir)
    result = SH.ingest(tables.lab_sheets)
    out = run_folder(spark, "ingest")
    result.set_aside.write.mode("overwrite").parquet(f"{out}/set_aside")
    result.superseded.write.mode("overwrite").parquet(f"{out}/superseded_versions")
    return result.current


def resent_delivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.resent_delivery_changes(SoilTables(spark, base_dir).lab_sheets)


def duplicate_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.duplicate_ingest_report(SoilTables(spark, base_dir).lab_sheets)


def scan_lab_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return WB.scan_workbooks(SoilTables(spark, base_dir).lab_workbooks)


# -- blocks -----------------------------------------------------------------------------------------
def locate_block_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    return load.located_layouts.select("delivery_id", "block_no", "anchor_row", "end_row")


def extract_block_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).extracted.select(
        "delivery_id", "block_no", "row_idx", "lab_id", "sample_id", "readings")


def filter_lab_id_range(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    return BL.id_range_rows(load.current, load.layouts)


def split_at_repeated_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    return BL.split_at_repeated_anchor(BL.id_range_rows(load.current, load.layouts), load.layouts)


def missing_anchor_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).missing_anchors


def block_row_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    return BL.row_count_mismatch(load.current, load.located_layouts, load.extracted)


def infer_sheet_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocks of every current sheet, each found without its own description; sheets without one are reported."""
    load = _load(spark, base_dir)
    found = IN.infer_layouts(load.current, load.located_layouts).checkpoint()
    load.current.select("delivery_id").distinct().join(found, "delivery_id", "left_anti").write.parquet(
        f"{run_folder(spark, 'inferred')}/sheets_without_blocks")
    return found


# -- samples ----------------------------------------------------------------------------------------
def build_sample_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).roster.select(
        "delivery_id", "lab_id", "sample_id", "site_name", "event_parsed", "date_num")


def match_upland_events_by_site_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).upland_by_site_date


def match_upland_events_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).upland_by_name


def wetland_sample_events(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = SoilTables(spark, base_dir)
    return SM.wetland_sample_events(tables.wetland_soil, tables.wetland_events)


def resolve_sample_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).metadata


def apply_metadata_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrected metadata; the metadata before correction is exported for review first."""
    load = _load(spark, base_dir)
    MS.export_for_review(spark, load.metadata, f"{run_folder(spark, 'review')}/sample_metadata")
    return load.corrected_metadata


def unresolved_event_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).unresolved


def duplicate_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SoilTables(spark, base_dir)
    return SM.duplicate_dimension_keys(t.upland_events, t.wetland_events, t.wetland_soil, t.crosswalk)


def samples_under_several_lab_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.samples_under_several_lab_ids(_load(spark, base_dir).roster)


def event_match_rate_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.event_match_rate_by_year(_load(spark, base_dir).metadata)


def late_deliveries(spark: SparkSession, base_dir: str, days: int = 365) -> DataFrame:
    load = _load(spark, base_dir)
    return SM.late_deliveries(load.current, load.metadata, days)


def export_sample_metadata_for_review(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    return MS.export_for_review(spark, load.metadata,
                                f"{run_folder(spark, 'review')}/sample_metadata")


def merge_reviewed_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's sample metadata merged with the reviewed one; conflicts and corrections of samples that are on no
    roster are reported."""
    load = _load(spark, base_dir)
    compared = RV.compare_edits(load.metadata, RV.exported_unresolved(load.metadata), load.tables.corrections).checkpoint()
    out = run_folder(spark, "reviewed-merge")
    RV.conflict_report(compared).write.parquet(f"{out}/conflicts")
    load.tables.corrections.join(load.metadata, RV.KEY, "left_anti").write.parquet(f"{out}/unused_corrections")
    RV.merge_edits(compared).write.parquet(f"{out}/metadata")
    return spark.read.parquet(f"{out}/metadata")


def suggest_sample_id_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    return RP.suggest_sample_ids(load.unresolved, load.styles, load.tables.upland_events, load.wetland)


def nearest_events_for_unresolved_samples(spark: SparkSession, base_dir: str, max_days: int = RP.MAX_DAYS) -> DataFrame:
    load = _load(spark, base_dir)
    return RP.nearest_events(load.unresolved, load.tables.upland_events, max_days)


def plan_delivery_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which missing events and crosswalk entries to add first."""
    load = _load(spark, base_dir)
    return RP.plan_fixes(RP.needed_fixes(load.violations, load.styles, load.unresolved, load.unmapped))


# -- readings ---------------------------------------------------------------------------------------
def unpivot_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _readings(_load(spark, base_dir).readings)


def attach_sample_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).with_metadata.select(
        "delivery_id", "block_no", "row_idx", "col_idx", "sample_id", "ParameterRaw", "Value",
        "Protocol", "SiteName", "EventName", "StartDate", "YearSampled")


def parameter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).parameter_counts


def unmapped_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).unmapped


def attach_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    return RD.attach_crosswalk(load.readings, load.labels).select(
        "delivery_id", "block_no", "row_idx", "col_idx", "sample_id", "ParameterRaw", "Value",
        "UnitRaw", "ParameterDataset", "UnitDataset")


def orphan_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    return _readings(_load(spark, base_dir).orphans)


def clean_reading_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).cleaned.select(
        "delivery_id", "block_no", "row_idx", "col_idx", "sample_id", "ParameterRaw", "Value",
        "raw_value")


def categorical_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return RD.with_minmax(_load(spark, base_dir).cleaned).select(
        "delivery_id", "block_no", "row_idx", "col_idx", "sample_id", "ParameterRaw", "Value",
        "Min", "Max", "reject_reason")


def extract_nondetects(spark: SparkSession, base_dir: str) -> DataFrame:
    return RD.nondetects(_load(spark, base_dir).cleaned).select(
        "delivery_id", "block_no", "row_idx", "col_idx", "sample_id", "ParameterRaw", "Value",
        "DataFlag", "Min", "Max")


def flag_nondetects_in_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return RD.with_nondetect_flags(_load(spark, base_dir).cleaned).select(
        "delivery_id", "block_no", "row_idx", "col_idx", "sample_id", "ParameterRaw", "Value",
        "DataFlag", "Min", "Max", "reject_reason")


def nodata_token_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return RD.nodata_token_audit(_load(spark, base_dir).readings)


# -- checks and master rows -------------------------------------------------------------------------
def build_master_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).master_rows()


def violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).violations


def hold_back_failing_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).hold_back


def split_accepted_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned, non-orphan reading marked accepted or not; rejects and accepted rows written."""
    load = _load(spark, base_dir)
    out = run_folder(spark, "split")
    load.rejects().write.mode("overwrite").parquet(f"{out}/rejects")
    MS.write_master(MS.with_result_ids(load.master_rows(), 0), f"{out}/master")
    return load.accepted_rejected()


def load_until_first_error(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    load.first_error_report().write.parquet(f"{run_folder(spark, 'first-errors')}/first_errors")
    return load.loaded_until_first_error()


def load_audit_records(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    path = f"{run_folder(spark, 'audit')}/load_audit"
    load.audit_records().write.mode("append").parquet(path)
    return spark.read.parquet(path)


def load_audit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    return load.audit_totals(load.audit_records())


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir).reconciliation()


# -- whole loads ------------------------------------------------------------------------------------
def _write_load(load: SoilLoad, considered: DataFrame, out: str, styles) -> None:
    """Write what a load reports beside its rows: violations, rejects, first errors and the audit."""
    in_scope = load.styles.filter(F.col("layout_style").isin(*styles)).select("delivery_id")
    load.violations.join(in_scope, "delivery_id", "left_semi").write.parquet(f"{out}/violations")
    rejected = considered.filter(F.col("outcome") == "rejected").select(
        "delivery_id", "block_no", "row_idx", "col_idx", "ParameterRaw", "Value", "raw_value", "reject_reason",
        "delivery_style")
    stops = F.col("delivery_style") == ID_RANGE
    rejected.filter(~stops).drop("delivery_style").write.parquet(f"{out}/rejects")
    (rejected.filter(stops).drop("delivery_style").dropDuplicates(["delivery_id", "block_no"])
     .write.parquet(f"{out}/first_errors"))
    load.load_audit(considered).write.parquet(f"{out}/load_audit")


def _run_load(spark: SparkSession, load: SoilLoad, label: str, styles=LOAD_STYLES,
              master_path: str | None = None) -> DataFrame:
    """Load the deliveries of ``styles`` into the master table at ``master_path``, or into a new one, and
    return the rows added."""
    out = run_folder(spark, label)
    considered = load.considered.filter(F.col("delivery_style").isin(*styles))
    _write_load(load, considered, out, styles)
    return MS.append_batch(spark, load.accepted(considered), master_path or f"{out}/master")


def load_two_block_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir).of_styles([TWO_BLOCK])
    return _run_load(spark, load, "two-block", [TWO_BLOCK])


def load_three_block_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir).of_styles([THREE_BLOCK])
    return _run_load(spark, load, "three-block", [THREE_BLOCK])


def load_id_range_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir).of_styles([ID_RANGE])
    return _run_load(spark, load, "id-range", [ID_RANGE])


def load_reviewed_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed deliveries only; their metadata is exported first, as it was before corrections."""
    load = _load(spark, base_dir).of_styles([REVIEWED])
    out = run_folder(spark, "reviewed-review")
    MS.export_for_review(spark, load.metadata, f"{out}/sample_metadata")
    load.unresolved.write.parquet(f"{out}/unresolved_warnings")
    return _run_load(spark, load, "reviewed", [REVIEWED])


def load_nondetect_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    out = run_folder(spark, "nondetects")
    load.load_audit(load.considered_nondetects).write.parquet(f"{out}/load_audit")
    return MS.append_batch(spark, load.nondetect_load(), f"{out}/master")


def load_all_deliveries(spark: SparkSession, base_dir: str, master_path: str | None = None,
                        nondetect_flags: bool = False) -> DataFrame:
    """Every layout in one job, into the master table at ``master_path`` or a new one; also writes a
    summary of the held-back deliveries. With ``nondetect_flags``, '<' readings load as flagged limits."""
    return _load_all(spark, SoilLoad(SoilTables(spark, base_dir), nondetect_flags=nondetect_flags), "all", master_path)


def _load_all(spark: SparkSession, load: SoilLoad, label: str, master_path: str | None = None) -> DataFrame:
    result = _run_load(spark, load, label, master_path=master_path)
    held = load.hold_back.join(load.load_held_deliveries, "delivery_id", "left_semi")
    held.write.parquet(f"{run_folder(spark, f'{label}-held')}/held_back")
    return result


def load_lab_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery that came as a workbook, by its own layout; files that can't be read are reported."""
    return load_workbook_tables(spark, SoilTables(spark, base_dir))


def load_workbook_tables(spark: SparkSession, tables: SoilTables) -> DataFrame:
    """Loads the latest workbook of each delivery. If that one can't be read, an older one doesn't replace it."""
    scanned = WB.scan_workbooks(tables.lab_workbooks).checkpoint(eager=True)
    problems = scanned.filter(F.col("problem").isNotNull()).drop("row_idx", "cells")
    problems.write.parquet(f"{run_folder(spark, 'workbooks')}/problems")
    current = scanned.filter(F.col("problem").isNull()).join(
        SH.latest_versions(tables.lab_workbooks), ["delivery_id", "received_at"], "left_semi")
    sheets = tables.with_table("lab_sheets", current).with_table("sheet_layouts", tables.workbook_layouts)
    return _load_all(spark, SoilLoad(sheets), "workbooks")


def load_into_master(spark: SparkSession, base_dir: str, master_path: str) -> DataFrame:
    """Load every current delivery into the master table at ``master_path`` and report its rows per year:
    YearSampled, rows_before, rows_added and rows_after."""
    def per_year(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("YearSampled").agg(F.count(F.lit(1)).alias(name))

    before = per_year(MS.read_master(spark, master_path), "rows_before").checkpoint(eager=True)
    added = per_year(load_all_deliveries(spark, base_dir, master_path), "rows_added").checkpoint(eager=True)
    counts = before.withColumn("rows_added", F.lit(0)).unionByName(added.withColumn("rows_before", F.lit(0)))
    totals = counts.groupBy("YearSampled").agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_added").alias("rows_added"))
    return totals.withColumn("rows_after", F.col("rows_before") + F.col("rows_added"))


def load_with_exports(spark: SparkSession, base_dir: str, exports: str) -> DataFrame:
    """Every layout in one job, with the lookup tables taken from the text exports in the folder ``exports``; dates in
    them that can't be read are reported."""
    EX.unreadable_dates(spark, exports).write.parquet(f"{run_folder(spark, 'exports')}/unreadable_dates")
    return _load_all(spark, SoilLoad(EX.with_exports(SoilTables(spark, base_dir), exports)), "exports")


def load_all_with_nondetects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every layout in one job, with readings below the detection limit kept as flagged values."""
    return load_all_deliveries(spark, base_dir, nondetect_flags=True)


def reject_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many readings of each delivery and parameter are refused, and why."""
    return _load(spark, base_dir).reject_reasons()


# -- master table -----------------------------------------------------------------------------------
def append_to_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master table so far with the rows of a new load; only the new rows are written."""
    load = _load(spark, base_dir)
    return _appended(spark, load.of_rows(load.loadable_rows), load.tables.soil_dataset, "append")


def skip_loaded_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``append_to_master``, without rows whose lineage the table has already."""
    load = _load(spark, base_dir)
    existing = load.tables.soil_dataset
    loaded = MS.of_deliveries(existing, load.current)
    return _appended(spark, load.of_rows(MS.skip_loaded(load.considered_rows, loaded)), existing, "skip")


def _appended(spark: SparkSession, rows: DataFrame, existing: DataFrame, label: str) -> DataFrame:
    path = f"{run_folder(spark, label)}/master"
    MS.write_master(MS.with_result_ids(rows, MS.max_result_id(existing)), path)
    return existing.select(*SOIL_DATASET.fieldNames()).unionByName(MS.read_master(spark, path))


def resume_interrupted_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """A load that stops after its first batch and is then run again."""
    load = _load(spark, base_dir)
    resumable = MS.ResumableLoad(spark, run_folder(spark, "resume"))
    resumable.start(load.tables.soil_dataset)
    loadable = load.current.select("delivery_id").distinct().join(
        load.load_held_deliveries, "delivery_id", "left_anti")
    resumable.run(load.considered_rows, loadable, n_batches=2, stop_after=1, finish=load.of_rows)
    resumable.run(load.considered_rows, loadable, n_batches=2, finish=load.of_rows)
    return resumable.table()


def replace_resent_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    load = _load(spark, base_dir)
    existing = load.tables.soil_dataset
    loadable = load.current.select("delivery_id").distinct().join(
        load.load_held_deliveries, "delivery_id", "left_anti")
    table, replaced = MS.replace_deliveries(existing, load.load_all(), loadable,
                                            MS.max_result_id(existing))
    out = run_folder(spark, "replace")
    MS.write_master(table, f"{out}/master", mode="overwrite")
    replaced.write.mode("overwrite").parquet(f"{out}/replaced_counts")
    return MS.read_master(spark, f"{out}/master")


def master_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.master_duplicate_rows(SoilTables(spark, base_dir).soil_dataset)


def dedupe_master_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'dedupe')}/master"
    MS.write_master(MS.dedupe(SoilTables(spark, base_dir).soil_dataset), path, mode="overwrite")
    return MS.read_master(spark, path)


def relabel_master(spark: SparkSession, base_dir: str, master_path: str) -> DataFrame:
    """The master table at ``master_path`` after its names and units were brought in line with the crosswalk;
    parameters that the crosswalk has not exactly once are reported."""
    crosswalk = SoilTables(spark, base_dir).crosswalk
    MS.relabel_master(spark, master_path, crosswalk)
    master = MS.read_master(spark, master_path)
    MS.ambiguous_parameters(master, crosswalk).write.parquet(f"{run_folder(spark, 'relabel')}/ambiguous_parameters")
    return master


def summarise_master(spark: SparkSession, master_path: str, summary_path: str) -> DataFrame:
    """Quantiles of each parameter's readings in the master table at ``master_path``, from the summary kept at
    ``summary_path``, which first takes in the rows appended since it was last asked."""
    summary = SU.update_summary(spark, master_path, summary_path)
    if summary is None:
        summary = SU.sketched(MS.read_master(spark, master_path))
    return SU.summary_quantiles(summary, dict(zip(ST.QUANTILE_NAMES, ST.QUANTILES)))


# -- master-table analytics -------------------------------------------------------------------------
def crosswalk_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SoilTables(spark, base_dir)
    return ST.crosswalk_coverage(t.sheet_layouts, t.crosswalk)


def site_parameter_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.site_parameter_summary(SoilTables(spark, base_dir).soil_dataset)


def site_summary_with_nondetects(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.site_summary_with_nondetects(SoilTables(spark, base_dir).soil_dataset)


def parameter_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.parameter_value_quantiles(SoilTables(spark, base_dir).soil_dataset)


def distinct_samples_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.distinct_samples(SoilTables(spark, base_dir).soil_dataset)


def reading_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.reading_outliers(SoilTables(spark, base_dir).soil_dataset)


def site_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.site_year_trend(ST.site_parameter_summary(SoilTables(spark, base_dir).soil_dataset))


def link_sample_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    return ID.sample_identity_groups(_load(spark, base_dir).roster)


# -- learned helpers --------------------------------------------------------------------------------
def texture_class_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return MD.texture_predictions(_load(spark, base_dir).readings)


def suggest_crosswalk_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SoilTables(spark, base_dir)
    return MD.suggest_crosswalk(t.sheet_layouts, t.crosswalk)


def reading_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the readings of the current load against each site's history in the master table."""
    load = _load(spark, base_dir)
    master = load.tables.soil_dataset
    profiles = MD.reading_profiles(master)
    histories = stored(MD.site_histories(profiles[0]), "site-histories")
    return MD.score_readings(load.master_rows_with_sites(histories), master, profiles=profiles)


# -- streaming --------------------------------------------------------------------------------------
def stream_delivery_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the sheet files through the load; return the master rows once all have arrived."""
    tables = SoilTables(spark, base_dir)
    runner = SL.StreamingLoad(tables, run_folder(spark, "stream-loads"))
    runner.run(SL.sheet_stream(spark, base_dir, "lab_sheets"))
    return runner.table()


def stream_partial_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream sheet rows that may arrive in parts; return how far each delivery version came and what it loaded."""
    runner = SP.PartialLoads(SoilTables(spark, base_dir), run_folder(spark, "stream-partial"))
    runner.run(SL.sheet_stream(spark, base_dir, "lab_sheets"))
    return runner.status()


def stream_violation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = SoilTables(spark, base_dir)
    runner = SL.ViolationAlerts(tables, run_folder(spark, "stream-alerts"))
    runner.run(SL.sheet_stream(spark, base_dir, "lab_sheets"))
    return runner.table()
