"""Deliveries whose sheet rows arrive in parts, loaded once all their declared blocks are there.

Arrived rows are kept under the folder of the run, in parts by a hash of the delivery, so a micro-batch reads again
only the parts that its own deliveries lie in. Each version of a delivery that gets new rows is judged, and loaded if
it is complete, from all its rows so far; what it gave before no longer counts. The outcome therefore doesn't depend
on how the rows were spread over batches. Everything a batch writes lies in a folder named by its epoch, which a
replayed epoch replaces, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.operators import blocks as BL
from edaphic.plans.load import SoilLoad
from edaphic.session import rows_with_keys
from edaphic.sources.master import path_exists
from edaphic.sources.tables import LAB_SHEETS, MASTER_ROWS, SoilTables
from edaphic.streaming.loads import version_columns, versioned

PARTS = 64
VERSION = ["delivery_id", "received_at"]
JUDGED = ("delivery_id string, received_at timestamp_ntz, rows_arrived bigint, blocks_declared bigint, "
          "blocks_complete bigint, complete boolean, judged_at timestamp_ntz, epoch bigint")


class PartialLoads:
    """``status()`` tells how far each version came, ``table()`` gives the master rows, ``overdue()`` what is late."""

    def __init__(self, tables: SoilTables, out_dir: str):
        self.tables, self.spark, self.out = tables, tables.spark, out_dir.rstrip("/")

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        part = F.pmod(F.xxhash64("delivery_id"), F.lit(PARTS)).cast("int")
        described = rows_with_keys(batch.filter("delivery_id is not null and row_idx is not null and cells is not null"),
                                   self.tables.sheet_layouts, ["delivery_id"])
        (described.select(*LAB_SHEETS.fieldNames(), part.alias("part")).write.mode("overwrite")
         .partitionBy("part").parquet(f"{self.out}/arrived/epoch={epoch}"))
        arrived = self._arrived().filter(F.col("epoch") <= epoch)
        touched = arrived.filter(F.col("epoch") == epoch).select(*VERSION, "part").distinct().checkpoint()
        parts = [r[0] for r in touched.select("part").distinct().collect()]  # at most PARTS numbers
        rows = rows_with_keys(arrived.filter(F.col("part").isin(parts)), touched, VERSION).select(*LAB_SHEETS.fieldNames())
        load = SoilLoad(versioned(self.tables, rows))
        verdicts = self._judge(load).checkpoint()
        complete = load.of_rows(rows_with_keys(load.considered_rows, verdicts.filter("complete"), ["delivery_id"]))
        (complete.withColumn("_key", F.col("delivery_id"))
         .select(*version_columns("_key"), *[c for c in MASTER_ROWS.fieldNames() if c != "delivery_id"])
         .write.mode("overwrite").parquet(f"{self.out}/rows/epoch={epoch}"))
        judged = verdicts.select(*version_columns(), *[c for c in verdicts.columns if c != "delivery_id"])
        # Written last: a version's rows count by the epoch in which it was last judged.
        judged.write.mode("overwrite").parquet(f"{self.out}/judged/epoch={epoch}")

    def _arrived(self) -> DataFrame:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LAB_SHEETS.fields)
        return self.spark.read.schema(f"{schema}, epoch bigint, part int").parquet(f"{self.out}/arrived")

    @staticmethod
    def _judge(load: SoilLoad) -> DataFrame:
        complete = BL.complete_blocks(load.current, load.located_layouts, load.last_rows)
        blocks = (load.located_layouts.select("delivery_id", "block_no")
                  .join(complete.withColumn("_whole", F.lit(1)), ["delivery_id", "block_no"], "left")
                  .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("blocks_declared"), F.count("_whole").alias("blocks_complete")))
        rows = load.current.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_arrived"))
        return rows.join(blocks, "delivery_id").select(
            "delivery_id", "rows_arrived", "blocks_declared", "blocks_complete",
            (F.col("blocks_complete") == F.col("blocks_declared")).alias("complete"), F.localtimestamp().alias("judged_at"))

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", checkpoint or f"{self.out}/_stream_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def _judged(self) -> DataFrame:
        """The last verdict on each version, and whether it is its delivery's ``latest`` complete one."""
        if not path_exists(self.spark, f"{self.out}/judged"):
            return self.spark.createDataFrame([], f"{JUDGED}, latest boolean")
        judged = self.spark.read.schema(JUDGED).parquet(f"{self.out}/judged")
        last = judged.join(judged.groupBy(*VERSION).agg(F.max("epoch").alias("epoch")), [*VERSION, "epoch"], "left_semi")
        newest = last.filter("complete").groupBy("delivery_id").agg(F.max("received_at").alias("received_at"))
        return last.join(newest.withColumn("_latest", F.lit(True)), VERSION, "left").withColumn(
            "latest", F.coalesce("_latest", F.lit(False))).drop("_latest")

    def table(self) -> DataFrame:
        """Master rows of each delivery's latest complete version."""
        if not path_exists(self.spark, f"{self.out}/rows"):
            return self.spark.createDataFrame([], MASTER_ROWS)
        return self._latest_rows().select(*MASTER_ROWS.fieldNames())

    def _latest_rows(self) -> DataFrame:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MASTER_ROWS.fields)
        rows = self.spark.read.schema(f"{schema}, received_at timestamp_ntz, epoch bigint").parquet(f"{self.out}/rows")
        return rows_with_keys(rows, self._judged().filter("latest"), [*VERSION, "epoch"])

    def status(self) -> DataFrame:
        """How many rows and blocks of each version are there, and how many master rows it has."""
        judged = self._judged()
        if not path_exists(self.spark, f"{self.out}/rows"):
            return judged.select(*VERSION, "rows_arrived", "blocks_declared", "blocks_complete", "complete", F.lit(0).cast("bigint").alias("rows_loaded"))
        loaded = self._latest_rows().groupBy(*VERSION).agg(F.count(F.lit(1)).alias("rows_loaded"))
        return judged.join(loaded, VERSION, "left").select(
            *VERSION, "rows_arrived", "blocks_declared", "blocks_complete", "complete", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))

    def overdue(self, hours: float) -> DataFrame:
        """Incomplete versions of which nothing new has arrived for ``hours``."""
        limit = F.localtimestamp() - F.make_dt_interval(hours=F.lit(0), mins=F.lit(0), secs=F.lit(hours * 3600))
        return self._judged().filter(~F.col("complete") & (F.col("judged_at") <= limit)).drop("epoch", "latest")
