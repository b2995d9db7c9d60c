"""Validation checks and the hold-back decision.

Every check returns the offending rows; ``violation_counts`` counts them per delivery and check, and a
delivery with any count is held back as a whole, so no partial delivery reaches the master table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_ANCHOR = "missing_anchor"
UNRESOLVED_EVENT = "unresolved_event"
UNMAPPED_PARAMETER = "unmapped_parameter"
ORPHAN_READING = "orphan_reading"


def violation_counts(missing: DataFrame, unresolved: DataFrame, unmapped: DataFrame,
                     orphan_samples: DataFrame) -> DataFrame:
    """delivery_id, check_name, n_failing: the rows of each table, and the readings of the orphan samples."""
    one = F.count(F.lit(1))
    parts = [(MISSING_ANCHOR, missing, one), (UNRESOLVED_EVENT, unresolved, one),
             (UNMAPPED_PARAMETER, unmapped, one), (ORPHAN_READING, orphan_samples, F.sum("n_readings"))]
    out = None
    for name, df, failing in parts:
        counted = (df.groupBy("delivery_id").agg(failing.alias("n_failing"))
                   .select("delivery_id", F.lit(name).alias("check_name"), "n_failing"))
        out = counted if out is None else out.unionByName(counted)
    return out.filter(F.col("n_failing") > 0)


def hold_back(deliveries: DataFrame, violations: DataFrame) -> DataFrame:
    """delivery_id, held_back, failed_checks (sorted) for every delivery of ``deliveries``."""
    failed = violations.groupBy("delivery_id").agg(
        F.array_sort(F.collect_set("check_name")).alias("failed_checks"))
    return (deliveries.select("delivery_id").distinct().join(failed, "delivery_id", "left")
            .select("delivery_id", F.col("failed_checks").isNotNull().alias("held_back"),
                    F.coalesce("failed_checks", F.array().cast("array<string>"))
                    .alias("failed_checks")))
