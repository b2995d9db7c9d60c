"""Spark session and working-folder helpers.

Jobs that cut lineage or write side outputs do so under the shared folder that the cluster names in
``spark.checkpoint.dir``; every job asks for it before it starts. A folder of our own is set only when the session has none and runs in local
mode (tests, a laptop); on a cluster a missing setting is an error rather than a silent local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "edaphic", master: str | None = None,
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured for these jobs: AQE with skew-join splitting and partition coalescing."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Sheet rows expand about tenfold into readings after the block join, so a small shuffle must
        # not be coalesced into a single task: keep partitions down to 32 KB.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32KB",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Let Spark remove checkpoint files of datasets that are no longer referenced, so a long
        # session running many loads does not fill the shared checkpoint folder.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="edaphic-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for the outputs of one run, beside the session's checkpoints."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/edaphic-runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in a run folder.

    That takes a fraction of a checkpoint's space, later steps read only the columns they use, and Spark knows how
    large the rows are, so it broadcasts them in a join only where they are few."""
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose columns ``on`` are, without nulls, in ``keys``.

    The keys that are wanted or those that aren't, whichever are fewer, are looked for. If these are few, Spark
    broadcasts them and ``rows``, which may be wide, need not be shuffled."""
    wanted = stored(keys.select(*on).distinct(), "wanted-keys")
    others = stored(rows.select(*on).distinct().join(wanted, on, "left_anti").dropna(), "other-keys")
    if others.count() < wanted.count():
        return rows.dropna(subset=on).join(others, on, "left_anti")
    return rows.join(wanted, on, "left_semi")
