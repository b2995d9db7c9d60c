"""The current sheet: each delivery's latest version, one row per sheet row.

A delivery may arrive twice with identical rows (an ingest repeated) or be re-issued later under the
same ``delivery_id`` with a later ``received_at``. Only the latest version is loaded.

Scale: the latest version per delivery is a partial aggregate (skew-safe even when one delivery holds
a large share of all rows). Only the superseded versions and the deliveries with repeated rows, which are few, are then
looked for, so that the cells needn't be shuffled for it. Only those of deliveries with repeats are, by delivery and
stretch of ``BUCKET_ROWS`` rows, a key that spreads every delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.functions.values import as_text, from_text
from edaphic.session import stored

#: At most as many as a long has bits.
BUCKET_ROWS = 64
REQUIRED = ("delivery_id", "row_idx", "cells")


@dataclass(frozen=True)
class SheetIngest:
    current: DataFrame       # delivery_id, row_idx, received_at, sheet_name, source_file, cells
    set_aside: DataFrame     # rows lacking a required field, as read
    superseded: DataFrame    # delivery_id, received_at, rows, current_received_at


def valid_rows(lab_sheets: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for name in REQUIRED:
        ok = ok & F.col(name).isNotNull()
    return lab_sheets.filter(ok)


def rows_set_aside(lab_sheets: DataFrame) -> DataFrame:
    bad = F.lit(False)
    for name in REQUIRED:
        bad = bad | F.col(name).isNull()
    return lab_sheets.filter(bad)


def latest_versions(rows: DataFrame) -> DataFrame:
    """delivery_id, received_at of each delivery's latest version."""
    return rows.groupBy("delivery_id").agg(F.max("received_at").alias("received_at"))


def current_sheet(lab_sheets: DataFrame) -> DataFrame:
    """Rows of each delivery's latest version, exact repeats once, one row per (delivery_id, row_idx)."""
    rows = valid_rows(lab_sheets).filter(F.col("received_at").isNotNull())
    latest = latest_versions(rows).withColumnRenamed("received_at", "_latest")
    versions = rows.select("delivery_id", "received_at").distinct()
    older = stored(versions.join(latest, "delivery_id").filter(F.col("received_at") < F.col("_latest")).drop("_latest"),
                   "older-versions")
    kept = rows.join(older, ["delivery_id", "received_at"], "left_anti").select(
        "delivery_id", "row_idx", "received_at", "sheet_name", "source_file", "cells")
    repeated = stored(repeated_deliveries(kept), "repeated-deliveries")
    return (kept.join(repeated, "delivery_id", "left_anti")
            .unionByName(_each_row_once(kept.join(repeated, "delivery_id", "left_semi"))))


def repeated_deliveries(rows: DataFrame) -> DataFrame:
    """delivery_id of the deliveries in which a row_idx occurs more than once. Each stretch of rows is summed up by one
    number with a bit for every row, so that a row for each stretch is shuffled instead of one for each sheet row."""
    stretches = rows.groupBy("delivery_id", F.floor(F.col("row_idx") / BUCKET_ROWS).alias("stretch")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(F.expr(f"shiftleft(1L, pmod(row_idx, {BUCKET_ROWS}))")).alias("present"))
    return stretches.filter(F.bit_count("present") < F.col("n")).select("delivery_id").distinct()


def _each_row_once(rows: DataFrame) -> DataFrame:
    bucket = F.floor(F.col("row_idx") / BUCKET_ROWS)
    return (rows.withColumns({"_bucket": bucket, "cells": as_text(F.col("cells"))}).repartition("delivery_id", "_bucket")
            .dropDuplicates(["delivery_id", "_bucket", "row_idx"]).withColumn("cells", from_text(F.col("cells")))
            .select("delivery_id", "row_idx", "received_at", "sheet_name", "source_file", "cells"))


def superseded_versions(lab_sheets: DataFrame) -> DataFrame:
    """Older versions of re-issued deliveries with their distinct row counts."""
    rows = valid_rows(lab_sheets)
    latest = latest_versions(rows).withColumnRenamed("received_at", "current_received_at")
    versions = (rows.select("delivery_id", "received_at", "row_idx").distinct()
                .groupBy("delivery_id", "received_at").agg(F.count(F.lit(1)).alias("rows")))
    return (versions.join(latest, "delivery_id")
            .filter(F.col("received_at") < F.col("current_received_at")))


def ingest(lab_sheets: DataFrame) -> SheetIngest:
    return SheetIngest(current_sheet(lab_sheets), rows_set_aside(lab_sheets),
                       superseded_versions(lab_sheets))


def resent_delivery_changes(lab_sheets: DataFrame) -> DataFrame:
    """Cells that differ between a re-issued delivery's latest version and the version before it.

    Versions are ranked on the small table of distinct (delivery_id, received_at); the two versions'
    cells are then exploded by position and full-outer-joined on (delivery_id, row_idx, cell_idx),
    so a cell absent in one version compares as null.
    """
    rows = valid_rows(lab_sheets).dropDuplicates(["delivery_id", "received_at", "row_idx"])
    versions = rows.select("delivery_id", "received_at").distinct()
    ranked = versions.withColumn(
        "version_rank",
        F.row_number().over(_by_delivery_latest_first()))
    pair = (ranked.filter(F.col("version_rank") <= 2)
            .groupBy("delivery_id")
            .agg(F.max("received_at").alias("new_received_at"),
                 F.min("received_at").alias("old_received_at"),
                 F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_versions") == 2).drop("n_versions"))

    def cells_of(which: str) -> DataFrame:
        side = rows.join(pair.select("delivery_id", F.col(f"{which}_received_at").alias("received_at")),
                         ["delivery_id", "received_at"], "left_semi")
        return side.select("delivery_id", "row_idx",
                           F.posexplode_outer("cells").alias("pos", f"{which}_value"))\
            .filter(F.col("pos").isNotNull())\
            .select("delivery_id", "row_idx", (F.col("pos") + 1).alias("cell_idx"), f"{which}_value")

    old_cells, new_cells = cells_of("old"), cells_of("new")
    diff = old_cells.join(new_cells, ["delivery_id", "row_idx", "cell_idx"], "full_outer")
    diff = diff.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return (diff.join(pair, "delivery_id")
            .select("delivery_id", "row_idx", "cell_idx", "old_value", "new_value",
                    "old_received_at", "new_received_at"))


def _by_delivery_latest_first():
    from pyspark.sql import Window
    return Window.partitionBy("delivery_id").orderBy(F.col("received_at").desc())


def duplicate_ingest_report(lab_sheets: DataFrame) -> DataFrame:
    """Per (delivery_id, received_at) with a repeated row: rows, distinct rows and the extra copies."""
    everything = list(lab_sheets.columns)
    copies = lab_sheets.groupBy(*everything).agg(F.count(F.lit(1)).alias("n"))
    return (copies.groupBy("delivery_id", "received_at")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("n").alias("max_copies"))
            .filter(F.col("max_copies") > 1)
            .select("delivery_id", "received_at", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_rows")))


# SQL statement of the current sheet over a table named lab_sheets (used to test current_sheet).
CURRENT_SHEET_SQL = """
WITH v AS (
  SELECT * FROM lab_sheets
  WHERE delivery_id IS NOT NULL AND row_idx IS NOT NULL AND cells IS NOT NULL),
latest AS (SELECT delivery_id, max(received_at) AS received_at FROM v GROUP BY delivery_id)
SELECT DISTINCT ON (v.delivery_id, v.row_idx)
       v.delivery_id, v.row_idx, v.received_at, v.sheet_name, v.source_file, v.cells
FROM v JOIN latest ON v.delivery_id = latest.delivery_id AND v.received_at = latest.received_at
"""

# SQL statement of the repeated-rows report over lab_sheets.
DUPLICATE_INGEST_SQL = """
WITH c AS (
  SELECT delivery_id, received_at, count(*) AS n FROM lab_sheets
  GROUP BY delivery_id, row_idx, cells, sheet_name, source_file, received_at)
SELECT delivery_id, received_at, CAST(sum(n) AS BIGINT) AS "rows",
       CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM c GROUP BY delivery_id, received_at HAVING max(n) > 1
"""
