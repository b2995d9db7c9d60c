"""Loads driven by Structured Streaming: deliveries are loaded as their sheet rows arrive.

``lab_sheets`` files are read as a file stream; each micro-batch is loaded with the batch load
(:class:`~edaphic.plans.load.SoilLoad`) against the static dimension tables. Exactly-once results
come from three things: the stream's checkpoint records which files were consumed; every batch writes
to a folder named by its epoch in overwrite mode, so a replayed epoch replaces its own output; and a
progress table records each loaded delivery version, so a version that arrives again adds nothing and
a later version supersedes the rows of earlier ones when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edaphic.plans.load import SoilLoad
from edaphic.session import rows_with_keys
from edaphic.sources.master import path_exists
from edaphic.sources.tables import LAB_SHEETS, MASTER_ROWS, SoilTables

VERSION_SEP = "\u0001"


def sheet_stream(spark: SparkSession, folder: str, table: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the sheet files in ``folder``, or of its table ``table``, be that one file
    <table>.parquet or a folder of that name with part files."""
    reader = spark.readStream.schema(LAB_SHEETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern may stand for a file or a folder, while a plain path must be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.{{parquet}}" if table else folder)


class StreamingLoad:
    """Load every arriving delivery version; ``table()`` gives the master rows of the latest ones."""

    def __init__(self, tables: SoilTables, out_dir: str):
        self.tables = tables
        self.spark = tables.spark
        self.out = out_dir.rstrip("/")

    def _progress(self) -> DataFrame:
        path = f"{self.out}/progress"
        if path_exists(self.spark, path):
            return self.spark.read.schema("delivery_id string, received_at timestamp_ntz, "
                                          "epoch long").parquet(path)
        return self.spark.createDataFrame([], "delivery_id string, received_at timestamp_ntz, "
                                              "epoch long")

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        seen = self._progress().filter(F.col("epoch") != epoch).select("delivery_id", "received_at")
        versions = batch.select("delivery_id", "received_at").distinct()
        newest_seen = seen.groupBy("delivery_id").agg(F.max("received_at").alias("seen_at"))
        fresh = (versions.join(newest_seen, "delivery_id", "left")
                 .filter(F.col("seen_at").isNull() | (F.col("received_at") > F.col("seen_at"))))
        rows = rows_with_keys(batch, fresh, ["delivery_id", "received_at"])
        load = SoilLoad(self.tables.with_table("lab_sheets", rows))
        version = load.current.select("delivery_id", "received_at").distinct()
        load.load_all().write.mode("overwrite").parquet(f"{self.out}/rows/epoch={epoch}")
        load.violations.write.mode("overwrite").parquet(f"{self.out}/violations/epoch={epoch}")
        load.considered.filter(F.col("outcome") == "rejected").write.mode("overwrite").parquet(f"{self.out}/rejects/epoch={epoch}")
        (version.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
         .parquet(f"{self.out}/progress/epoch={epoch}"))

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", checkpoint or f"{self.out}/_stream_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def table(self) -> DataFrame:
        """Master rows of each delivery's latest loaded version."""
        if not path_exists(self.spark, f"{self.out}/rows"):
            return self.spark.createDataFrame([], MASTER_ROWS)
        # An epoch loads one version of a delivery at most, so the epoch tells a row's version.
        latest = self._progress().groupBy("delivery_id").agg(F.max_by("epoch", "received_at").alias("epoch"))
        rows = self.spark.read.schema(T.StructType([*MASTER_ROWS.fields, T.StructField("epoch", T.LongType())])).parquet(f"{self.out}/rows")
        return rows_with_keys(rows, latest, ["delivery_id", "epoch"]).select(*MASTER_ROWS.fieldNames())


def versioned(tables: SoilTables, sheets: DataFrame) -> SoilTables:
    """Tables in which every delivery version is a delivery of its own (key delivery_id + version)."""
    key = F.concat_ws(VERSION_SEP, F.col("delivery_id"), F.col("received_at").cast("string"))
    versions = sheets.select("delivery_id", "received_at").distinct().withColumn("version_key", key)
    keyed_sheets = sheets.withColumn("delivery_id", key)
    keyed_layouts = (tables.sheet_layouts.join(versions, "delivery_id")
                     .withColumn("delivery_id", F.col("version_key"))
                     .drop("version_key", "received_at"))
    keyed_corrections = (tables.corrections.join(versions, "delivery_id")
                         .withColumn("delivery_id", F.col("version_key")).drop("version_key", "received_at"))
    return (tables.with_table("lab_sheets", keyed_sheets).with_table("sheet_layouts", keyed_layouts)
            .with_table("metadata_corrections", keyed_corrections))


def version_columns(key: str = "delivery_id") -> tuple:
    """delivery_id and received_at of the key that ``versioned`` makes of them."""
    parts = F.split(F.col(key), VERSION_SEP)
    return parts[0].alias("delivery_id"), parts[1].cast("timestamp_ntz").alias("received_at")


def version_violations(tables: SoilTables, sheets: DataFrame) -> DataFrame:
    """delivery_id, received_at, check_name, n_failing of each delivery version on its own."""
    counts = SoilLoad(versioned(tables, sheets)).violations
    return counts.select(*version_columns(), "check_name", "n_failing")


class ViolationAlerts:
    """Write violation counts per delivery version as each micro-batch arrives."""

    def __init__(self, tables: SoilTables, out_dir: str):
        self.tables = tables
        self.spark = tables.spark
        self.out = out_dir.rstrip("/")

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        alerts = version_violations(self.tables, batch)
        alerts.write.mode("overwrite").parquet(f"{self.out}/alerts/epoch={epoch}")

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", checkpoint or f"{self.out}/_stream_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def table(self) -> DataFrame:
        schema = "delivery_id string, received_at timestamp_ntz, check_name string, n_failing long"
        if not path_exists(self.spark, f"{self.out}/alerts"):
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema + ", epoch long").parquet(f"{self.out}/alerts")
                .drop("epoch").dropDuplicates(["delivery_id", "received_at", "check_name"]))
