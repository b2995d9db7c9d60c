"""What would let held-back samples and deliveries load: likely IDs, near events, and what to add first.

Nothing is chosen here. Each suggestion is listed for a person to confirm, ties included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edaphic.functions.ids import datenum_from_event, event_from_sample
from edaphic.operators import checks as CH
from edaphic.operators.blocks import ID_RANGE

SAMPLE_KEY = ["delivery_id", "SampleName_Lab", "SampleName_Field"]
UPLAND, WETLAND = "upland", "wetland"
MAX_DAYS = 7
#: Characters left out of a text at a time to find similar ones. More make fewer keys, and more texts to compare for each.
GAP = 3
REVIEWED = "reviewed"


def _gap_keys(text: Column, length: Column) -> Column:
    """The text with GAP characters left out, for each place where that can be, with ``length`` and the place. A text of
    ``length`` + 1 characters loses one more. Texts that one change makes equal share the key whose gap hides it."""
    longer = F.char_length(text) - length
    places = F.when(length >= 0, F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(GAP))).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(
        length.cast("string"), F.lit(":"), at.cast("string"), F.lit(":"), text.substr(F.lit(1), at),
        text.substr(F.least(at + GAP, length) + longer + 1, F.char_length(text) + 1)))


def _edit_keys(text: str) -> Column:
    """Keys of a text beside others of its length or one character more, and beside those of one less."""
    length = F.char_length(F.col(text))
    return F.concat(_gap_keys(F.col(text), length), _gap_keys(F.col(text), length - 1))


def one_edit_apart(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``asked.text`` and ``known.suggestion`` that inserting, removing or replacing one character makes
    equal, for equal ``kind``. Only texts that share a key are compared, which an equality join finds."""
    left = asked.select("kind", "text").distinct().select("kind", "text", F.explode(_edit_keys("text")).alias("key"))
    right = known.select("kind", "suggestion").distinct().select(
        "kind", "suggestion", F.explode(_edit_keys("suggestion")).alias("key"))
    return (left.join(right, ["kind", "key"]).filter(F.levenshtein("text", "suggestion") == 1)
            .select("kind", "text", "suggestion").distinct())


def suggest_sample_ids(unresolved: DataFrame, styles: DataFrame, upland_events: DataFrame, wetland: DataFrame) -> DataFrame:
    """For each unresolved sample the events and wetland samples whose ID differs by one character.

    ``kind`` keeps apart what is compared with what: event names as the events have them for id_range sheets,
    names made of site and date for the others, and whole sample IDs for wetland samples."""
    samples = unresolved.select(*SAMPLE_KEY).join(styles.withColumnRenamed("layout_style", "style"), "delivery_id", "left")
    by_name = F.coalesce(F.col("style") == ID_RANGE, F.lit(False))
    asked = samples.select(*SAMPLE_KEY, F.inline(F.array(
        F.struct(F.when(by_name, "event_name").otherwise("site_date").alias("kind"), event_from_sample(F.col("SampleName_Field")).alias("text")),
        F.struct(F.lit(WETLAND).alias("kind"), F.col("SampleName_Field").alias("text")))))
    dated = upland_events.filter("StartDate is not null")
    known = (dated.select(F.lit("event_name").alias("kind"), F.col("EventName").alias("suggestion"))
             .unionByName(dated.select(F.lit("site_date").alias("kind"), F.concat("SiteName", F.lit("_"), "DateNum").alias("suggestion")))
             .unionByName(wetland.select(F.lit(WETLAND).alias("kind"), F.col("Chem").alias("suggestion"))))
    source = F.when(F.col("kind") == WETLAND, WETLAND).otherwise(UPLAND)
    found = (asked.join(one_edit_apart(asked, known.filter("suggestion is not null")), ["kind", "text"])
             .select(*SAMPLE_KEY, source.alias("source"), "suggestion").distinct())
    return found.withColumn("n_suggestions", F.count(F.lit(1)).over(Window.partitionBy(*SAMPLE_KEY)))


def nearest_events(unresolved: DataFrame, upland_events: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """The site's events nearest in time to each unresolved sample, at most ``max_days`` days away.

    Days are put in bins of ``max_days`` + 1, so each candidate lies in the sample's own bin or beside it and is
    found by equality of site and bin."""
    width = max_days + 1
    number = datenum_from_event(event_from_sample(F.col("SampleName_Field")))
    date = F.when(number.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(number, F.lit("yyyyMMdd"))).cast("date")
    day = lambda c: F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))
    samples = (unresolved.select(*SAMPLE_KEY, "SiteName", date.alias("sample_date")).distinct().filter("sample_date is not null")
               .withColumn("_bin", F.floor(day("sample_date") / width))
               .withColumn("_bin", F.explode(F.array(F.col("_bin") - 1, F.col("_bin"), F.col("_bin") + 1))))
    events = (upland_events.select("SiteName", "EventName", F.col("StartDate").cast("date").alias("event_date")).distinct()
              .filter("event_date is not null").withColumn("_bin", F.floor(day("event_date") / width)))
    apart = F.datediff("event_date", "sample_date")
    near = samples.join(events, ["SiteName", "_bin"]).withColumn("days_apart", apart).filter(F.abs("days_apart") <= max_days)
    nearest = near.groupBy(*SAMPLE_KEY).agg(F.min(F.abs("days_apart")).alias("_least"))
    return (near.join(nearest, SAMPLE_KEY).filter(F.abs("days_apart") == F.col("_least"))
            .select(*SAMPLE_KEY, "sample_date", "EventName", "event_date", "days_apart"))


def needed_fixes(violations: DataFrame, styles: DataFrame, unresolved: DataFrame, unmapped: DataFrame) -> DataFrame:
    """delivery_id, fix_kind, fix_value: the events and crosswalk entries that held-back deliveries lack. Those with
    a missing anchor or an orphan reading are left out, as no such entry helps them."""
    beyond = violations.filter(F.col("check_name").isin(CH.MISSING_ANCHOR, CH.ORPHAN_READING)).select("delivery_id")
    reviewed = styles.filter(F.col("layout_style") == REVIEWED).select("delivery_id")
    events = unresolved.join(reviewed, "delivery_id", "left_anti").select(
        "delivery_id", F.lit("event").alias("fix_kind"), event_from_sample(F.col("SampleName_Field")).alias("fix_value"))
    parameters = unmapped.select("delivery_id", F.lit("parameter").alias("fix_kind"), F.col("ParameterRaw").alias("fix_value"))
    return events.unionByName(parameters).distinct().join(beyond, "delivery_id", "left_anti")


def plan_fixes(needs: DataFrame) -> DataFrame:
    """The order in which to make the fixes in ``needs`` so that deliveries are released soonest.

    Each step makes all fixes of the waiting deliveries that need the fewest. A delivery is released in the step of
    its last fix. Only one number for each step reaches the driver."""
    fix = ["fix_kind", "fix_value"]
    needs = needs.checkpoint()
    waiting, steps, step = needs, None, 0
    while True:
        counts = waiting.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_n"))
        least = counts.agg(F.min("_n")).first()[0]
        if least is None:
            break
        step += 1
        made = (waiting.join(counts.filter(F.col("_n") == least), "delivery_id", "left_semi").select(*fix).distinct()
                .withColumn("step", F.lit(step)).checkpoint())
        steps = made if steps is None else steps.unionByName(made)
        waiting = waiting.join(made, fix, "left_anti").checkpoint()
    if steps is None:
        steps = needs.select(*fix, F.lit(0).alias("step"))
    timed = needs.join(steps, fix)
    released = timed.groupBy("delivery_id").agg(F.max("step").alias("_released"))
    return (timed.join(released, "delivery_id").groupBy(*fix, "step")
            .agg(F.count(F.lit(1)).alias("n_deliveries"), F.count_if(F.col("step") == F.col("_released")).alias("n_released")))
