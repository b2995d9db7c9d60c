"""The master results table and the load's side outputs, as Parquet folders.

The master table is partitioned by ``YearSampled``. New rows get fresh, unique ``result_id`` values
(the current maximum plus a per-partition-unique offset, computed without a global sort) and
``loaded_at`` = the time of the load.

Writes never delete a folder given as an argument: a rewrite (dedupe, replace) writes a new version
folder and returns its path; :class:`ResumableLoad` records per-delivery progress so that a load
stopped part-way and restarted ends with every new row exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edaphic.operators.readings import FIRST_READING, pack_rows, unpack_rows
from edaphic.session import rows_with_keys, stored
from edaphic.sources.tables import MASTER_ROWS, SOIL_DATASET, conform

LINEAGE_KEY = ["delivery_id", "block_no", "row_idx", "col_idx"]
MASTER_PARTITION = "YearSampled"
#: Lets a reader skip row groups without a delivery where their dictionary of values has grown too large to keep.
DELIVERY_FILTER = {"parquet.bloom.filter.enabled#delivery_id": "true"}
#: How the files of the master table are written.
MASTER_FILES = {**DELIVERY_FILTER, "compression": "zstd"}
#: Up to so many deliveries are looked for by name; a larger load reads the whole master table.
FEW_DELIVERIES = 200
#: Years whose files a task writes at the same time; rows of more years are sorted.
OPEN_YEARS = 64


def read_master(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.schema(SOIL_DATASET).parquet(path), SOIL_DATASET, "master")


def max_result_id(master: DataFrame | None) -> int:
    if master is None:
        return 0
    top = master.agg(F.max("result_id")).first()[0]
    return int(top) if top is not None else 0


def with_result_ids(rows: DataFrame, start_after: int, loaded_at=None) -> DataFrame:
    """Add result_id (unique, above ``start_after``) and loaded_at to master rows."""
    stamp = F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    rows = rows.select(*MASTER_ROWS.fieldNames())
    return rows.select((F.lit(start_after + 1) + F.monotonically_increasing_id()).alias("result_id"),
                       *MASTER_ROWS.fieldNames(), stamp.alias("loaded_at"))


@contextmanager
def years_side_by_side(spark: SparkSession):
    """Within it, a task writes the files of up to OPEN_YEARS years at once, so rows needn't be sorted by year."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_YEARS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_master(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Each task writes its own rows of every year; gathering the rows of a year first would shuffle all of them."""
    with years_side_by_side(rows.sparkSession):
        (rows.select(*SOIL_DATASET.fieldNames()).write.mode(mode)
         .options(**MASTER_FILES).partitionBy(MASTER_PARTITION).parquet(path))


def append_batch(spark: SparkSession, rows: DataFrame, master_path: str) -> DataFrame:
    """Append master rows to the table at ``master_path``, made if it isn't there, with no duplicate check
    and without touching the rows in it; return the rows added, without result_id and loaded_at."""
    existing = read_master(spark, master_path) if path_exists(spark, master_path) else None
    last = max_result_id(existing)
    write_master(with_result_ids(rows, last), master_path)
    return read_master(spark, master_path).filter(F.col("result_id") > last).select(*MASTER_ROWS.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def skip_loaded(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows whose lineage is not already in the master table, so a rerun appends nothing. Block rows that weren't taken
    apart into readings lose the readings that it has, which moves a tenth as many rows."""
    if "readings" in rows.columns:
        return _without_loaded(rows, existing)
    return rows.join(existing.select(*LINEAGE_KEY).distinct(), LINEAGE_KEY, "left_anti")


def _without_loaded(block_rows: DataFrame, existing: DataFrame) -> DataFrame:
    row = LINEAGE_KEY[:3]
    loaded = stored(existing.join(stored(block_rows.select("delivery_id").distinct(), "deliveries"), "delivery_id", "left_semi")
                    .groupBy(*row).agg(F.collect_set("col_idx").alias("_loaded")), "loaded-readings")
    rows = unpack_rows(pack_rows(block_rows).join(loaded, row, "left"))
    left = F.transform("readings", lambda value, i: F.when(~F.array_contains("_loaded", i + FIRST_READING), value))
    return rows.withColumn("readings", F.when(F.col("_loaded").isNull(), F.col("readings")).otherwise(left)).drop("_loaded")


def of_deliveries(master: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The part of the master table that may hold rows of ``deliveries``, for use in ``skip_loaded``.

    For a few deliveries that is their own rows, each found by an equality test, which Parquet answers per row
    group from dictionaries and Bloom filters. For more it is the whole table."""
    ids = [r[0] for r in deliveries.select("delivery_id").distinct().limit(FEW_DELIVERIES + 1).collect()]
    if len(ids) > FEW_DELIVERIES:
        return master
    return master.filter(reduce(or_, [F.col("delivery_id") == i for i in ids], F.lit(False)))


def seed_master(existing: DataFrame, master_path: str) -> None:
    """Copy an existing master table into a new folder (the source is never modified)."""
    write_master(existing, master_path, mode="overwrite")


def replace_deliveries(existing: DataFrame, new_rows: DataFrame, loaded: DataFrame,
                       start_after: int) -> tuple[DataFrame, DataFrame]:
    """(master after replacement, replaced row counts per delivery).

    ``loaded`` lists the deliveries that were loaded (not held back); their old rows are replaced by
    the new rows, while every other delivery keeps its rows.
    """
    ids = stored(existing.select("delivery_id").distinct().join(loaded, "delivery_id", "left_semi"), "replaced-deliveries")
    kept = existing.join(ids, "delivery_id", "left_anti")
    replaced = (existing.join(ids, "delivery_id", "left_semi").groupBy("delivery_id")
                .agg(F.count(F.lit(1)).alias("replaced_rows")))
    fresh = with_result_ids(new_rows, start_after)
    return kept.select(*SOIL_DATASET.fieldNames()).unionByName(fresh), replaced


def copy_groups(master: DataFrame) -> list[str]:
    return [c for c in master.columns if c not in ("result_id", "loaded_at")]


def master_duplicate_rows(master: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but result_id and loaded_at (nulls equal)."""
    groups = master.groupBy(*copy_groups(master)).agg(
        F.count(F.lit(1)).alias("copies"), F.min("result_id").alias("keep_result_id"))
    return groups.filter(F.col("copies") >= 2).select(
        "delivery_id", "block_no", "row_idx", "col_idx", "ParameterRaw", "copies", "keep_result_id")


def dedupe(master: DataFrame) -> DataFrame:
    """Keep from each copy group only the row with the smallest result_id.

    One partial aggregate per copy group (skew-safe however large a group is); ``min_by`` recovers
    the kept row's loaded_at without a join back.
    """
    cols = copy_groups(master)
    kept = master.groupBy(*cols).agg(F.min("result_id").alias("result_id"),
                                     F.min_by("loaded_at", "result_id").alias("loaded_at"))
    return kept.select(*SOIL_DATASET.fieldNames())


RELABELLED = ("UnitRaw", "ParameterDataset", "UnitDataset")


def relabelled(master: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Master rows with the crosswalk's current names and units, and ``changed`` where they had others. Parameters
    with no crosswalk row, or with several, keep theirs."""
    labels = crosswalk.groupBy(F.col("ParameterNative").alias("ParameterRaw")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("UnitNative").alias("_UnitRaw"),
        F.first("ParameterDataset").alias("_ParameterDataset"), F.first("UnitDataset").alias("_UnitDataset"))
    joined = master.join(labels.filter("_rows = 1"), "ParameterRaw", "left")
    new = {c: F.when(F.col("_rows").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)) for c in RELABELLED}
    changed = F.lit(False)
    for c in RELABELLED:
        changed = changed | ~new[c].eqNullSafe(F.col(c))
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in master.columns], changed.alias("changed"))


def ambiguous_parameters(master: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """ParameterRaw, crosswalk_rows and master_rows of the parameters that the crosswalk has not exactly once."""
    counts = crosswalk.groupBy(F.col("ParameterNative").alias("ParameterRaw")).agg(F.count(F.lit(1)).alias("crosswalk_rows"))
    used = master.groupBy("ParameterRaw").agg(F.count(F.lit(1)).alias("master_rows"))
    return (used.join(counts, "ParameterRaw", "left").na.fill(0, ["crosswalk_rows"]).filter("crosswalk_rows != 1")
            .select("ParameterRaw", "crosswalk_rows", "master_rows"))


def relabel_master(spark: SparkSession, master_path: str, crosswalk: DataFrame) -> list:
    """Bring the names and units in the master table at ``master_path`` in line with the crosswalk. Only the
    sampling years with a changed row are rewritten; the files of the others stay. Returns those years."""
    rows = relabelled(read_master(spark, master_path), crosswalk)
    years = [r[0] for r in rows.filter("changed").select(MASTER_PARTITION).distinct().collect()]  # one row a year
    if years:
        of_years = F.col(MASTER_PARTITION).isin([y for y in years if y is not None])
        if None in years:
            of_years = F.coalesce(of_years, F.lit(True))
        rewrite_years(rows.filter(of_years).drop("changed"), master_path)
    return years


def rewrite_years(rows: DataFrame, master_path: str) -> None:
    """Replace the partitions of the years in ``rows`` by these rows, once all are written."""
    (rows.select(*SOIL_DATASET.fieldNames()).hint("rebalance", MASTER_PARTITION).write.mode("overwrite")
     .options(**MASTER_FILES).option("partitionOverwriteMode", "dynamic").partitionBy(MASTER_PARTITION).parquet(master_path))


class ResumableLoad:
    """Append a load in recorded batches so that a restart neither loses nor repeats deliveries.

    Layout under ``root``: ``base`` (the master as it was), ``batches/<batch_id>`` (new rows of one
    batch) and ``progress`` (delivery_id, batch_id of every committed delivery). A delivery's rows in
    a batch count only once the progress row of that delivery and batch is written, after the batch's data.
    Rows without one, even in a batch whose progress was written in part, are ignored and loaded again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    def progress(self) -> DataFrame:
        if path_exists(self.spark, self.progress_path):
            return self.spark.read.schema("delivery_id string, batch_id string").parquet(
                self.progress_path)
        return self.spark.createDataFrame([], "delivery_id string, batch_id string")

    def start(self, existing: DataFrame) -> None:
        if not path_exists(self.spark, f"{self.root}/base/_SUCCESS"):
            seed_master(existing, f"{self.root}/base")

    def run(self, rows: DataFrame, deliveries: DataFrame, n_batches: int = 1,
            stop_after: int | None = None, finish: Callable[[DataFrame], DataFrame] = lambda part: part) -> None:
        """Load ``rows`` for the ``deliveries`` not yet committed, in ``n_batches`` batches.

        ``finish`` makes master rows of a batch's rows, if they aren't that already. ``stop_after`` stops after that many batches, as an interruption would.
        """
        done = self.progress().select("delivery_id")
        todo = deliveries.select("delivery_id").distinct().join(done, "delivery_id", "left_anti")
        todo = stored(todo.withColumn("batch", F.pmod(F.xxhash64("delivery_id"), F.lit(n_batches))), "to-load")
        for batch in range(n_batches):
            if stop_after is not None and batch >= stop_after:
                return
            ids = todo.filter(F.col("batch") == batch).select("delivery_id")
            batch_id = uuid.uuid4().hex
            new = with_result_ids(finish(rows_with_keys(rows, ids, ["delivery_id"])), self._last_result_id())
            write_master(new, f"{self.root}/batches/batch_id={batch_id}", mode="overwrite")
            (ids.withColumn("batch_id", F.lit(batch_id)).write.mode("append")
             .parquet(self.progress_path))

    def table(self) -> DataFrame:
        base = read_master(self.spark, f"{self.root}/base")
        if not path_exists(self.spark, f"{self.root}/batches"):
            return base
        committed = rows_with_keys(self._batches(), self.progress(), ["batch_id", "delivery_id"])
        return base.unionByName(committed.select(*SOIL_DATASET.fieldNames()))

    def _batches(self) -> DataFrame:
        """The rows of all batches, also those that don't count."""
        batch_schema = T.StructType(SOIL_DATASET.fields + [T.StructField("batch_id", T.StringType())])
        return self.spark.read.schema(batch_schema).parquet(f"{self.root}/batches")

    def _last_result_id(self) -> int:
        written = self._batches() if path_exists(self.spark, f"{self.root}/batches") else None
        return max(max_result_id(read_master(self.spark, f"{self.root}/base")), max_result_id(written))


REVIEW_FORMAT = {"header": True, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_for_review(spark: SparkSession, metadata: DataFrame, path: str) -> DataFrame:
    """Write all sample metadata as CSV with a header for hand correction; return what was written."""
    out = metadata.select("delivery_id", "SampleName_Lab", "SampleName_Field", "Protocol",
                          "SiteName", "EventName", "StartDate",
                          F.coalesce(F.col("EventName") == "TBD", F.lit(False)).alias("needs_review"))
    out.write.mode("overwrite").options(**REVIEW_FORMAT).csv(path)
    return read_reviewed(spark, path)


def read_reviewed(spark: SparkSession, path: str) -> DataFrame:
    """Sample metadata that was exported for review, edited or not."""
    return (spark.read.options(**REVIEW_FORMAT)
            .schema("delivery_id string, SampleName_Lab string, SampleName_Field string, "
                    "Protocol string, SiteName string, EventName string, StartDate timestamp_ntz, "
                    "needs_review boolean").csv(path))


# The columns that make two master rows copies of each other (all but result_id and loaded_at).
_COPY_COLUMNS = ", ".join(f'"{c}"' for c in SOIL_DATASET.fieldNames()
                          if c not in ("result_id", "loaded_at"))

# SQL statement of master_duplicate_rows over soil_dataset.
MASTER_DUPLICATE_ROWS_SQL = f"""
SELECT delivery_id, block_no, row_idx, col_idx, ParameterRaw, count(*) AS copies,
       min(result_id) AS keep_result_id
FROM soil_dataset GROUP BY {_COPY_COLUMNS} HAVING count(*) >= 2
"""
