"""Quantiles of the master table's readings, kept up to date with each append.

A summary has one row per standard parameter and unit: the number of readings and a KLL sketch of their
values. Sketches merge, so an update reads only the rows appended since the last one: their ``result_id``
lies above all earlier ones, and Parquet skips the files and row groups below. Any quantile can then be asked of
the summary alone, however large the master table is. Its rank is off by at most 1 % of the readings.

Each update writes a new version folder, named by the last ``result_id`` it covers. A version counts once Spark
has marked it as complete, so an update that was stopped is simply run again. Rows that were changed or removed
later stay in the summary; after a rewrite of the master table, start a new summary in an empty folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edaphic.operators.master_stats import numeric_rows
from edaphic.sources.master import read_master

PARAMETER = ["ParameterDataset", "UnitDataset"]
#: Values kept per level of a sketch. The rank error shrinks with it: about 0.4 % here, 1.3 % at the default of 200.
SKETCH_SIZE = 800


def sketched(master: DataFrame) -> DataFrame:
    """Per parameter and unit: ``n``, the number of numeric readings, and their ``sketch``. NaN is no reading."""
    rows = numeric_rows(master).filter(~F.isnan("Min"))
    return rows.groupBy(*PARAMETER).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("Min", SKETCH_SIZE).alias("sketch"))


def merged(summaries: DataFrame) -> DataFrame:
    """One summary of the rows of several."""
    return summaries.groupBy(*PARAMETER).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def latest_version(spark: SparkSession, summary_path: str) -> str | None:
    """Name of the newest complete version; it begins with the last ``result_id`` covered."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{summary_path}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return max((f.getPath().getParent().getName() for f in found or []), default=None)


def update_summary(spark: SparkSession, master_path: str, summary_path: str) -> DataFrame | None:
    """Add the rows appended to the master table since the last update; returns the summary, or None while
    the table has never had a row."""
    version = latest_version(spark, summary_path)
    new = read_master(spark, master_path)
    if version:
        new = new.filter(F.col("result_id") > int(version.split("-")[0]))
    last = new.agg(F.max("result_id")).first()[0]
    if last is not None:
        # Rows appended from now on belong to the next update.
        summary = sketched(new.filter(F.col("result_id") <= last))
        if version:
            summary = merged(summary.unionByName(spark.read.parquet(f"{summary_path}/{version}")))
        version = f"{last:020d}-{uuid.uuid4().hex}"
        summary.write.parquet(f"{summary_path}/{version}")
    return spark.read.parquet(f"{summary_path}/{version}") if version else None


def summary_quantiles(summary: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Per parameter and unit: ``n`` and a column for each named quantile."""
    return summary.select(*PARAMETER, "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(name)
                                             for name, q in quantiles.items()])
