"""Taking back sample metadata that a person has edited.

Between an export and its return the event tables may have learned more. A three-way merge keeps both: a value
that the person left as exported is taken from today's metadata, one that they changed stays theirs. Where both
changed a value differently, theirs stands and the conflict is reported. Null is a value like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.operators.samples import UNRESOLVED

KEY = ["delivery_id", "SampleName_Lab", "SampleName_Field"]
COLUMNS = ["Protocol", "SiteName", "EventName", "StartDate"]


def exported_unresolved(metadata: DataFrame) -> DataFrame:
    """The samples as an export shows them before any event is entered."""
    return metadata.select(*KEY, F.lit(UNRESOLVED).alias("Protocol"), "SiteName", F.lit(UNRESOLVED).alias("EventName"),
                           F.lit(None).cast("timestamp_ntz").alias("StartDate")).distinct()


def compare_edits(today: DataFrame, exported: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Today's samples with a struct ``exported``, ``reviewed`` and ``today`` of the four columns, one row for each
    combination of different rows of a sample. Samples without a reviewed row count as returned unchanged."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEY, F.struct(*COLUMNS).alias(name)).distinct()

    joined = side(today, "today").join(side(exported, "exported"), KEY, "left").join(side(reviewed, "reviewed"), KEY, "left")
    exported_or_today = F.coalesce("exported", "today")
    return joined.select(*KEY, "today", exported_or_today.alias("exported"), F.coalesce("reviewed", exported_or_today).alias("reviewed"))


def merge_edits(compared: DataFrame) -> DataFrame:
    """The merged metadata of each sample with the sorted names of its ``edited`` columns and of its ``conflicts``."""
    def changed(column: str):
        return ~F.col(f"reviewed.{column}").eqNullSafe(F.col(f"exported.{column}"))

    def conflicting(column: str):
        today = F.col(f"today.{column}")
        return changed(column) & ~today.eqNullSafe(F.col(f"reviewed.{column}")) & ~today.eqNullSafe(F.col(f"exported.{column}"))

    def named(test):
        return F.array_compact(F.array(*[F.when(test(c), F.lit(c)) for c in sorted(COLUMNS)]))

    merged = [F.when(changed(c), F.col(f"reviewed.{c}")).otherwise(F.col(f"today.{c}")).alias(c) for c in COLUMNS]
    return compared.select(*KEY, *merged, named(changed).alias("edited"), named(conflicting).alias("conflicts")).distinct()


def conflict_report(compared: DataFrame) -> DataFrame:
    """One row for each conflicting column of a sample with its exported, reviewed and today's value as text."""
    values = F.array(*[F.struct(F.lit(c).alias("column"), *[F.col(f"{side}.{c}").cast("string").alias(side)
                                                            for side in ("exported", "reviewed", "today")]) for c in COLUMNS])
    rows = compared.select(*KEY, F.inline(values)).distinct()
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    return rows.filter(~same("reviewed", "exported") & ~same("today", "reviewed") & ~same("today", "exported"))
