"""Readings: unpivot block rows, attach sample metadata and crosswalk labels, clean and classify.

A reading is one non-null cell of a block row. Its lineage (delivery_id, block_no, row_idx, col_idx)
is carried to the master table, since a master row has no natural key of its own. ``col_idx`` counts
the lab ID as 0, so the first reading is 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.functions import values as V
from edaphic.operators.blocks import ID_RANGE

#: The columns of a row cut out of a block.
BLOCK_ROW = ("delivery_id", "block_no", "row_idx", "lab_id", "sample_id", "readings", "param_names", "layout_style",
             "delivery_style", "nodata_token", "roster_block", "first_col")
#: Those that its readings need.
READING_ROW = ("delivery_id", "block_no", "row_idx", "sample_id", "readings", "param_names", "delivery_style", "nodata_token")
#: The ``col_idx`` of a row's first reading.
FIRST_READING = 2
READING_KEY = ("delivery_id", "block_no", "row_idx", "col_idx")


def unpivot(extracted: DataFrame) -> DataFrame:
    """One row per non-null reading, named by the declared parameter at its position. Columns that were joined to the
    block rows before come along, so that no join has to move ten times as many readings."""
    own = [c for c in READING_ROW if c != "readings"]
    joined = [c for c in extracted.columns if c not in BLOCK_ROW]
    exploded = extracted.select(*own, *joined, F.posexplode("readings").alias("pos", "Value"))
    return exploded.filter(F.col("Value").isNotNull()).select(
        "delivery_id", "block_no", "row_idx", (F.col("pos") + FIRST_READING).alias("col_idx"), "sample_id",
        F.element_at("param_names", F.col("pos") + 1).alias("ParameterRaw"), "Value",
        "delivery_style", "nodata_token", *joined)


def pack_rows(extracted: DataFrame) -> DataFrame:
    """Block rows with their arrays as text, to be joined; ``unpack_rows`` gives the arrays back."""
    return extracted.withColumns({c: V.as_text(F.col(c)) for c in ("readings", "param_names")})


def unpack_rows(packed: DataFrame) -> DataFrame:
    return packed.withColumns({c: V.from_text(F.col(c)) for c in ("readings", "param_names")})


def attach_metadata(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join of readings or block rows on (delivery_id, sample_id = SampleName_Field); ``_matched`` marks a
    roster hit."""
    meta = metadata.select(
        "delivery_id", F.col("SampleName_Field").alias("sample_id"), "Protocol", "SiteName",
        "EventName", "StartDate", "YearSampled", F.lit(True).alias("_matched"))
    return (readings.join(meta, ["delivery_id", "sample_id"], "left")
            .withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False))))


def parameter_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("delivery_id", "ParameterRaw").agg(F.count(F.lit(1)).alias("n_readings"))


def crosswalk_labels(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk as a join side, which Spark broadcasts if its size allows."""
    return crosswalk.select(F.col("ParameterNative").alias("ParameterRaw"), F.col("UnitNative").alias("UnitRaw"),
                            "ParameterDataset", "UnitDataset")


def attach_crosswalk(readings: DataFrame, labels: DataFrame) -> DataFrame:
    return readings.join(labels, "ParameterRaw", "left")


def unmapped_parameters(counts: DataFrame, labels: DataFrame) -> DataFrame:
    return counts.join(labels.select("ParameterRaw"), "ParameterRaw", "left_anti").select(
        "delivery_id", "ParameterRaw", "n_readings")


def orphan_samples(extracted: DataFrame, metadata: DataFrame) -> DataFrame:
    """delivery_id, sample_id and n_readings of the samples in non-id_range sheets that aren't on the delivery's roster."""
    found = F.size(F.filter("readings", lambda r: r.isNotNull()))
    samples = extracted.filter(F.col("delivery_style") != ID_RANGE).groupBy("delivery_id", "sample_id").agg(
        F.sum(found).alias("n_readings"))
    roster = metadata.select("delivery_id", F.col("SampleName_Field").alias("sample_id"))
    return samples.join(roster, ["delivery_id", "sample_id"], "left_anti").filter("n_readings > 0")


def mark_orphans(extracted: DataFrame, samples: DataFrame) -> DataFrame:
    """Block rows with ``_matched``: false for those of ``samples``, which may have no sample ID."""
    marked = samples.select(F.col("delivery_id").alias("_delivery"), F.col("sample_id").alias("_sample"), F.lit(False).alias("_known"))
    same = (F.col("delivery_id") == F.col("_delivery")) & F.col("sample_id").eqNullSafe(F.col("_sample"))
    return (extracted.join(marked, same, "left").withColumn("_matched", F.coalesce("_known", F.lit(True)))
            .drop("_delivery", "_sample", "_known"))


def clean(readings: DataFrame) -> DataFrame:
    """No-data token to 'ND', spaces removed, 'ND' dropped; id_range readings pass unchanged.

    Adds ``raw_value`` (the original text) and ``nodata`` (dropped by cleaning); the dropped rows are
    kept here so audits can count them, and :func:`clean_readings` filters them out.
    """
    cleaned = V.strip_spaces(V.mark_nodata(F.col("Value"), F.col("nodata_token")))
    ranged = F.col("delivery_style") == ID_RANGE
    value = F.when(ranged, F.col("Value")).otherwise(cleaned)
    return readings.withColumns({
        "raw_value": F.col("Value"),
        "Value": value,
        "nodata": ~ranged & (value == V.NODATA),
    })


def clean_readings(readings: DataFrame) -> DataFrame:
    return clean(readings).filter(~F.col("nodata"))


def with_minmax(cleaned: DataFrame) -> DataFrame:
    """Min = Max = -999 for categorical parameters, the number for plain decimals, else rejected."""
    categorical = V.is_categorical(F.col("ParameterRaw"))
    trimmed = V.trim_spaces(F.col("raw_value"))
    numeric = V.is_plain_decimal(trimmed)
    number = F.when(categorical, F.lit(V.CATEGORICAL_MINMAX)).when(
        numeric, trimmed.try_cast("double"))
    return cleaned.withColumns({
        "Min": number,
        "Max": number,
        "reject_reason": F.when(~categorical & ~numeric, F.lit("not_numeric")),
    })


def with_nondetect_flags(cleaned: DataFrame) -> DataFrame:
    """As :func:`with_minmax`, but '<' and a plain decimal loads as the limit flagged '<'."""
    base = with_minmax(cleaned)
    limit = V.nondetect_limit(F.col("Value"))
    nondetect = ~V.is_categorical(F.col("ParameterRaw")) & F.col("reject_reason").isNotNull() \
        & limit.isNotNull()
    return base.withColumns({
        "Value": F.when(nondetect, limit).otherwise(F.col("Value")),
        "DataFlag": F.when(nondetect, F.lit("<")).otherwise(F.lit("Null")),
        "Min": F.when(nondetect, F.lit(None).cast("double")).otherwise(F.col("Min")),
        "Max": F.when(nondetect, F.lit(None).cast("double")).otherwise(F.col("Max")),
        "reject_reason": F.when(nondetect, F.lit(None).cast("string"))
        .otherwise(F.col("reject_reason")),
    })


def nondetects(cleaned: DataFrame) -> DataFrame:
    """Only readings containing '<': every '<' removed and trimmed, flagged '<', Min and Max null."""
    return cleaned.filter(F.col("Value").contains("<")).withColumns({
        "Value": V.trim_spaces(F.replace(F.col("Value"), F.lit("<"), F.lit(""))),
        "DataFlag": F.lit("<"),
        "Min": F.lit(None).cast("double"),
        "Max": F.lit(None).cast("double"),
    })


def nodata_token_audit(readings: DataFrame) -> DataFrame:
    """How cleaning changed each delivery's readings: dropped, token_inside, spaces_removed, unchanged."""
    c = clean(readings)
    token = F.col("nodata_token")
    has_token = (token.isNotNull() & (F.char_length(token) > 0)
                 & (F.col("delivery_style") != ID_RANGE)
                 & F.coalesce(F.col("raw_value").contains(token), F.lit(False)))
    outcome = (F.when(F.col("nodata"), F.lit("dropped"))
               .when(has_token, F.lit("token_inside"))
               .when(F.col("raw_value") != F.col("Value"), F.lit("spaces_removed"))
               .otherwise(F.lit("unchanged")))
    return (c.select("delivery_id", outcome.alias("outcome")).groupBy("delivery_id", "outcome")
            .agg(F.count(F.lit(1)).alias("n")))
