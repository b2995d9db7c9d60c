"""Summaries of the master results table.

Numeric rows are those with a non-null ``Min`` that is not the categorical marker -999. Exact medians
are ranked only among the values that approximate quantiles leave in question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edaphic.functions.values import CATEGORICAL_MINMAX, is_plain_decimal, nondetect_limit, strip_spaces
from edaphic.sources.master import dedupe

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
QUANTILE_NAMES = ("p01", "p25", "p50", "p75", "p99")
QUANTILE_ACCURACY = 10_000
#: Ten times the error of an approximate quantile.
MEDIAN_MARGIN = 0.001
OUTLIER_SCORE = 5.0


def numeric_rows(master: DataFrame) -> DataFrame:
    return master.filter(F.col("Min").isNotNull() & (F.col("Min") != CATEGORICAL_MINMAX))


def site_parameter_summary(master: DataFrame) -> DataFrame:
    rows = numeric_rows(dedupe(master)).filter(F.col("YearSampled").isNotNull())
    return rows.groupBy("SiteName", "ParameterDataset", "YearSampled").agg(
        F.count(F.lit(1)).alias("n"), F.min("Min").alias("min_value"),
        F.max("Min").alias("max_value"), F.avg("Min").alias("mean_value"))


def site_summary_with_nondetects(master: DataFrame) -> DataFrame:
    """Median and mean per site, parameter and unit, with readings below a detection limit taken into account.

    The Kaplan-Meier estimator for left-censored data: the share of readings at or below x is the product, over
    the distinct detected values v above x, of 1 - d / r, where d readings equal v and r readings and limits are at
    most v. The smallest limit stands for what lies below all detected values. A median below them is null.
    Readings are counted per distinct value first, so the work of a group grows with its distinct values only."""
    group = ["SiteName", "ParameterDataset", "UnitDataset"]
    text = strip_spaces(F.col("Value"))
    limit = F.when(F.col("Min").isNull(), F.coalesce(
        nondetect_limit(text), F.when((F.col("DataFlag") == "<") & is_plain_decimal(text), text)).try_cast("double"))
    finite = ~F.isnan("Min") & (F.abs("Min") != float("inf")) & (F.col("Min") != CATEGORICAL_MINMAX)
    detected = F.when(finite, F.col("Min"))
    values = (dedupe(master).select(*group, F.coalesce(detected, limit).alias("v"), detected.isNotNull().alias("_detected"))
              .filter("v is not null").groupBy(*group, "v")
              .agg(F.count_if("_detected").alias("d"), F.count_if(~F.col("_detected")).alias("c")))
    upwards = Window.partitionBy(*group).orderBy("v")
    downwards = Window.partitionBy(*group).orderBy(F.col("v").desc())
    stays = F.when(F.col("d") > 0, 1 - F.col("d") / F.col("r")).otherwise(F.lit(1.0))
    placed = (values.withColumn("r", F.sum(F.col("d") + F.col("c")).over(upwards))
              .withColumn("above", F.coalesce(F.product(stays).over(downwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)))
              .withColumn("below", F.col("above") * stays))
    half = 0.5 - 1e-9
    found = placed.groupBy(*group).agg(
        F.sum("d").alias("n_detected"), F.sum("c").alias("n_below"), F.min("below").alias("_rest"),
        F.min(F.when((F.col("d") > 0) & (F.col("above") >= half), F.col("v"))).alias("_median"),
        F.sum(F.when(F.col("d") > 0, F.col("v") * F.col("above") * F.col("d") / F.col("r"))).alias("_mean"),
        F.min(F.when(F.col("c") > 0, F.col("v"))).alias("_limit"))
    some = F.col("n_detected") > 0
    return found.select(*group, "n_detected", "n_below",
                        F.when(some & (F.col("_rest") < half), F.col("_median")).alias("median_value"),
                        F.when(some, F.col("_mean") + F.coalesce(F.col("_limit") * F.col("_rest"), F.lit(0.0))).alias("mean_value"))


def parameter_value_quantiles(master: DataFrame) -> DataFrame:
    rows = numeric_rows(master)
    q = F.percentile_approx("Min", list(QUANTILES), QUANTILE_ACCURACY)
    out = rows.groupBy("ParameterDataset", "UnitDataset").agg(F.count(F.lit(1)).alias("n"),
                                                               q.alias("q"))
    return out.select("ParameterDataset", "UnitDataset", "n",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(QUANTILE_NAMES)])


def distinct_samples(master: DataFrame) -> DataFrame:
    """Sampled events per site and year, exactly: a site has few events, so a sketch would save nothing."""
    rows = master.filter(F.col("YearSampled").isNotNull())
    event = F.when(F.col("EventName") != "TBD", F.col("EventName"))
    events = rows.select("SiteName", "YearSampled", event.alias("event")).distinct()
    return events.groupBy("SiteName", "YearSampled").agg(F.count("event").alias("events"))


def lower_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """key, median: the lower middle value of each group, exactly.

    Approximate quantiles on both sides of the middle enclose it. Rows below them are only counted; values
    are ranked between them, so that a group which holds most rows leaves one task few of them to sort."""
    near = rows.groupBy(key).agg(
        F.percentile_approx(value, [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN], QUANTILE_ACCURACY).alias("near"),
        F.ceil(F.count(value) / 2).alias("target"))
    low, high = F.col("near")[0], F.col("near")[1]
    placed = rows.select(key, value).join(near, key).filter(F.col(value) <= high)
    # All values below the enclosed ones stand together as one null, which sorts first.
    counts = placed.groupBy(key, F.when(F.col(value) >= low, F.col(value)).alias("median")).agg(
        F.count(F.lit(1)).alias("n"), F.first("target").alias("target"))
    running = Window.partitionBy(key).orderBy("median").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("reached", F.sum("n").over(running))
    return reached.filter((F.col("reached") >= F.col("target")) & (F.col("reached") - F.col("n") < F.col("target"))
                          ).select(key, "median")


def median_and_mad(rows: DataFrame, key: str, value: str) -> DataFrame:
    """key, m (lower median of value), d (lower median of |value - m|)."""
    med = lower_median(rows, key, value).withColumnRenamed("median", "m")
    deviations = rows.select(key, value).join(med, key).select(key, F.abs(F.col(value) - F.col("m")).alias("dev"))
    return med.join(lower_median(deviations, key, "dev").withColumnRenamed("median", "d"), key)


def reading_outliers(master: DataFrame, threshold: float = OUTLIER_SCORE) -> DataFrame:
    rows = numeric_rows(master)
    stats = median_and_mad(rows, "ParameterDataset", "Min")
    score = F.abs(F.col("Min") - F.col("m")) / F.col("d")
    return (rows.join(stats, "ParameterDataset")
            .filter((F.col("d") > 0) & (score > threshold))
            .select("result_id", "ParameterDataset", "Min", score.alias("score")))


def site_year_trend(summary: DataFrame) -> DataFrame:
    x, y = F.col("YearSampled").cast("double"), F.col("mean_value")
    out = summary.groupBy("SiteName", "ParameterDataset").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.min("YearSampled").alias("first_year"),
        F.max("YearSampled").alias("last_year"),
        (F.covar_pop(x, y) / F.var_pop(x)).alias("slope"))
    return out.filter(F.col("years") >= 3)


def crosswalk_coverage(sheet_layouts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    declared = (sheet_layouts.dropDuplicates(["delivery_id", "block_no"])
                .select("layout_style", "delivery_id", F.explode("param_names").alias("param_name"))
                .distinct())
    per = declared.groupBy("layout_style", "param_name").agg(
        F.countDistinct("delivery_id").alias("deliveries"))
    mapped = crosswalk.groupBy(F.col("ParameterNative").alias("param_name")).agg(
        F.count(F.lit(1)).alias("mapped_rows"))
    return per.join(mapped, "param_name", "left").select(
        "layout_style", "param_name", "deliveries",
        F.coalesce("mapped_rows", F.lit(0)).cast("bigint").alias("mapped_rows"))


_COPY_COLUMNS = ('Protocol, SiteName, EventName, StartDate, YearSampled, ParameterRaw, UnitRaw, '
                 'ParameterDataset, UnitDataset, QC_Status, QC_Flag, QC_Notes, DataFlag, "Count", '
                 'StDev, STErr, "Value", "Min", "Max", delivery_id, block_no, row_idx, col_idx')

# SQL statement of site_parameter_summary over soil_dataset (copies counted once).
SITE_PARAMETER_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT {_COPY_COLUMNS} FROM soil_dataset)
SELECT SiteName, ParameterDataset, YearSampled, count(*) AS n, min("Min") AS min_value,
       max("Min") AS max_value, avg("Min") AS mean_value
FROM d WHERE "Min" IS NOT NULL AND "Min" <> -999 AND YearSampled IS NOT NULL
GROUP BY SiteName, ParameterDataset, YearSampled
"""

# SQL statement of reading_outliers over soil_dataset (quantile_disc gives the lower middle value).
READING_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM soil_dataset WHERE "Min" IS NOT NULL AND "Min" <> -999),
m AS (SELECT ParameterDataset, quantile_disc("Min", 0.5) AS m FROM r GROUP BY ParameterDataset),
d AS (SELECT r.ParameterDataset, quantile_disc(abs(r."Min" - m.m), 0.5) AS d
      FROM r JOIN m ON r.ParameterDataset = m.ParameterDataset GROUP BY r.ParameterDataset)
SELECT r.result_id, r.ParameterDataset, r."Min", abs(r."Min" - m.m) / d.d AS score
FROM r JOIN m ON r.ParameterDataset = m.ParameterDataset
       JOIN d ON r.ParameterDataset = d.ParameterDataset
WHERE d.d > 0 AND abs(r."Min" - m.m) / d.d > 5
"""

# SQL statement of site_year_trend over soil_dataset.
SITE_YEAR_TREND_SQL = f"""
WITH d AS (SELECT DISTINCT {_COPY_COLUMNS} FROM soil_dataset),
s AS (SELECT SiteName, ParameterDataset, YearSampled, avg("Min") AS mean_value
      FROM d WHERE "Min" IS NOT NULL AND "Min" <> -999 AND YearSampled IS NOT NULL
      GROUP BY SiteName, ParameterDataset, YearSampled)
SELECT SiteName, ParameterDataset, CAST(count(*) AS INTEGER) AS years,
       min(YearSampled) AS first_year, max(YearSampled) AS last_year,
       regr_slope(mean_value, YearSampled) AS slope
FROM s GROUP BY SiteName, ParameterDataset HAVING count(*) >= 3
"""

# SQL statement of crosswalk_coverage over sheet_layouts and name_unit_crosswalk.
CROSSWALK_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT ON (delivery_id, block_no) * FROM sheet_layouts),
p AS (SELECT DISTINCT layout_style, delivery_id, unnest(param_names) AS param_name FROM l),
c AS (SELECT ParameterNative, count(*) AS k FROM name_unit_crosswalk GROUP BY ParameterNative)
SELECT p.layout_style, p.param_name, count(DISTINCT p.delivery_id) AS deliveries,
       CAST(coalesce(max(c.k), 0) AS BIGINT) AS mapped_rows
FROM p LEFT JOIN c ON c.ParameterNative = p.param_name
GROUP BY p.layout_style, p.param_name
"""
