"""Learned helpers: soil texture class, crosswalk name suggestions, reading plausibility.

All three train and score with Spark: a Spark ML decision tree for texture, an inverted-index join on
character trigrams for name suggestions (no cross join), and per-site robust statistics for anomalies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edaphic.functions import values as V
from edaphic.operators.master_stats import numeric_rows
from edaphic.session import stored
from edaphic.sources.master import dedupe

# The twelve soil texture classes of the USDA texture triangle, lower case.
TEXTURE_CLASSES = ("sand", "loamy sand", "sandy loam", "loam", "silt loam", "silt",
                   "sandy clay loam", "clay loam", "silty clay loam", "sandy clay", "silty clay",
                   "clay")
FRACTIONS = {"Sand (%)": "sand", "Silt (%)": "silt", "Clay (%)": "clay"}
TEXTURE_PARAMETER = "Texture Class"


def normalize_label(label):
    """Lower case, runs of white space (no-break space included) collapsed to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(label), r"[\s ]+", " ")
    return F.btrim(collapsed, F.lit(" "))


def texture_samples(readings: DataFrame) -> DataFrame:
    """delivery_id, sample_id, sand, silt, clay, label for three_block samples with all three numbers.

    ``readings`` are unpivoted readings (Value as in the sheet). A sample listed twice keeps the
    largest of its values; ``label`` is null unless the lab's text is a known texture class.
    """
    rows = readings.filter((F.col("delivery_style") == "three_block")
                           & F.col("ParameterRaw").isin(*FRACTIONS, TEXTURE_PARAMETER)
                           & F.col("sample_id").isNotNull())
    trimmed = V.trim_spaces(F.col("Value"))
    number = F.when(V.is_plain_decimal(trimmed), trimmed.try_cast("double"))
    label = normalize_label(F.col("Value"))
    aggs = [F.max(F.when(F.col("ParameterRaw") == raw, number)).alias(name)
            for raw, name in FRACTIONS.items()]
    aggs.append(F.max(F.when((F.col("ParameterRaw") == TEXTURE_PARAMETER)
                             & label.isin(*TEXTURE_CLASSES), label)).alias("label"))
    samples = rows.groupBy("delivery_id", "sample_id").agg(*aggs)
    return samples.filter(F.col("sand").isNotNull() & F.col("silt").isNotNull()
                          & F.col("clay").isNotNull())


def texture_pipeline(max_depth: int = 12) -> Pipeline:
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["sand", "silt", "clay"], outputCol="features")
    tree = DecisionTreeClassifier(labelCol="label_idx", featuresCol="features", maxDepth=max_depth,
                                  maxBins=128, seed=7)
    return Pipeline(stages=[indexer, assembler, tree])


def fit_texture(training: DataFrame, max_depth: int = 12):
    return texture_pipeline(max_depth).fit(training)


def predict_texture(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels)
    return back.transform(model.transform(rows))


def texture_predictions(readings: DataFrame) -> DataFrame:
    """delivery_id, sample_id, predicted_class for samples with three fractions and no usable label."""
    samples = texture_samples(readings)
    training = samples.filter(F.col("label").isNotNull())
    model = fit_texture(training)
    todo = samples.filter(F.col("label").isNull())
    return predict_texture(model, todo).select("delivery_id", "sample_id", "predicted_class")


def texture_holdout_accuracy(readings: DataFrame, seed: int = 11) -> float:
    """Accuracy on a random fifth of the labelled samples held out from training."""
    labelled = texture_samples(readings).filter(F.col("label").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    scored = predict_texture(fit_texture(train), test)
    hit = scored.agg(F.avg((F.col("predicted_class") == F.col("label")).cast("double"))).first()[0]
    return float(hit or 0.0)


def name_key(name):
    """Lower case with everything but letters and digits removed: 'OM(%)' and 'OM (%)' agree."""
    return F.regexp_replace(F.lower(name), r"[^a-z0-9]", "")


def trigrams(key):
    """The character trigrams of a key padded with '#' at both ends (short names still match)."""
    padded = F.concat(F.lit("##"), key, F.lit("##"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(padded) - 2, F.lit(1))),
                       lambda i: F.substring(padded, i, F.lit(3)))


def suggest_crosswalk(sheet_layouts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """For each declared parameter name the crosswalk lacks, its closest known native names.

    Similarity is the Jaccard index of character-trigram sets of the normalized names; candidates meet
    only through shared trigrams (an inverted-index join). Output: ParameterRaw, rank,
    ParameterNative, ParameterDataset, UnitDataset, similarity; names that are equally close all appear.
    """
    declared = (sheet_layouts.select(F.explode("param_names").alias("ParameterRaw")).distinct())
    unknown = declared.join(crosswalk.select(F.col("ParameterNative").alias("ParameterRaw")),
                            "ParameterRaw", "left_anti")
    known = crosswalk.select("ParameterNative", "ParameterDataset", "UnitDataset")
    u_grams = unknown.select("ParameterRaw", F.array_distinct(trigrams(name_key(F.col("ParameterRaw"))))
                             .alias("grams"))
    k_grams = known.select("ParameterNative", "ParameterDataset", "UnitDataset",
                           F.array_distinct(trigrams(name_key(F.col("ParameterNative")))).alias("grams"))
    u_sizes = u_grams.select("ParameterRaw", F.size("grams").alias("u_n"))
    k_sizes = k_grams.select("ParameterNative", F.size("grams").alias("k_n")).distinct()
    u_ex = u_grams.select("ParameterRaw", F.explode("grams").alias("gram"))
    k_ex = k_grams.select("ParameterNative", F.explode("grams").alias("gram")).distinct()
    shared = (u_ex.join(k_ex, "gram").groupBy("ParameterRaw", "ParameterNative")
              .agg(F.count(F.lit(1)).alias("shared")))
    scored = (shared.join(u_sizes, "ParameterRaw").join(k_sizes, "ParameterNative")
              .withColumn("similarity",
                          F.col("shared") / (F.col("u_n") + F.col("k_n") - F.col("shared"))))
    best = Window.partitionBy("ParameterRaw").orderBy(F.col("similarity").desc())
    ranked = scored.withColumn("rank", F.rank().over(best)).filter(F.col("rank") == 1)
    return (ranked.join(known, "ParameterNative")
            .select("ParameterRaw", "rank", "ParameterNative", "ParameterDataset", "UnitDataset",
                    F.round("similarity", 4).alias("similarity")))


ANOMALY_SCORE = 6.0
#: A site's own readings count as much as those of all sites once it has this many.
PRIOR_READINGS = 5
MAD_SCALE = 1.4826


def reading_profiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (SiteName, ParameterDataset) and per ParameterDataset: median, MAD-based spread, n."""
    rows = stored(numeric_rows(dedupe(master)).select("SiteName", "ParameterDataset", "Min"), "master-readings")

    def profile(keys):
        med = rows.groupBy(*keys).agg(F.percentile_approx("Min", 0.5, accuracy).alias("median"),
                                      F.count(F.lit(1)).alias("n"))
        dev = (rows.join(med, keys).withColumn("dev", F.abs(F.col("Min") - F.col("median")))
               .groupBy(*keys).agg(F.percentile_approx("dev", 0.5, accuracy).alias("mad")))
        return med.join(dev, keys)

    site = profile(["SiteName", "ParameterDataset"])
    overall = profile(["ParameterDataset"]).select(
        "ParameterDataset", F.col("median").alias("p_median"), F.col("mad").alias("p_mad"),
        F.col("n").alias("p_n"))
    return site, overall


def site_histories(site: DataFrame) -> DataFrame:
    """SiteName and ``history``, a map from each parameter to the site's profile of it. Block rows that have it before
    they are taken apart into readings spare ``score_readings`` a join with ten times as many rows."""
    entry = F.struct("ParameterDataset", F.struct("median", "mad", "n"))
    return site.dropna(subset=["SiteName", "ParameterDataset"]).groupBy("SiteName").agg(
        F.map_from_entries(F.collect_list(entry)).alias("history"))


def score_readings(new_rows: DataFrame, master: DataFrame, threshold: float = ANOMALY_SCORE,
                   profiles: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Robust z-score of each new numeric reading against its site's history, pooled with that of the
    parameter at all sites; the more readings a site has, the more its own history counts. ``new_rows`` may have the
    ``history`` of their site from ``site_histories``, and ``profiles`` be the master table's, if they are known."""
    site, overall = profiles or reading_profiles(master)
    rows = numeric_rows(new_rows)
    if "history" in rows.columns:
        profile = F.try_element_at("history", F.col("ParameterDataset"))
        rows = rows.withColumns({name: profile[name] for name in ("median", "mad", "n")}).drop("history")
    else:
        rows = rows.join(site, ["SiteName", "ParameterDataset"], "left")
    joined = rows.join(stored(overall, "parameter-profiles"), "ParameterDataset", "left")
    own = F.coalesce(F.col("n"), F.lit(0)) / (F.coalesce(F.col("n"), F.lit(0)) + PRIOR_READINGS)

    def pooled(site_value: str, parameter_value: str):
        return own * F.coalesce(site_value, F.lit(0.0)) + (1 - own) * F.col(parameter_value)

    median, mad = pooled("median", "p_median"), pooled("mad", "p_mad")
    spread = F.greatest(mad * MAD_SCALE, F.lit(1e-9))
    score = F.abs(F.col("Min") - median) / spread
    return joined.select(
        "delivery_id", "block_no", "row_idx", "col_idx", "SiteName", "ParameterDataset", "Min",
        median.alias("expected_median"), mad.alias("expected_mad"),
        own.alias("site_weight"),
        score.alias("score"), F.coalesce(score > threshold, F.lit(False)).alias("implausible"))
