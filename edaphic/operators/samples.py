"""Sample roster and sample metadata: which field event each delivered sample belongs to.

The roster is taken from the block a layout marks as the roster block. Upland samples are matched to
upland events by site and date (or, for id_range sheets, by the event name parsed from the sample ID);
a wetland soil label that names the sample takes precedence and sets the protocol to WEI.

Joins keep duplicate keys on purpose: a sample under two lab IDs, or an event entered twice, gives
several metadata rows, and the load reports such keys instead of silently choosing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.functions.ids import datenum_from_event, event_from_sample, site_from_sample
from edaphic.operators.blocks import ID_RANGE

UPLANDS = "VCSS"
WETLANDS = "WEI"
UNRESOLVED = "TBD"

METADATA_COLUMNS = ("delivery_id", "SampleName_Lab", "SampleName_Field", "Protocol", "SiteName",
                    "EventName", "StartDate", "YearSampled")


def sample_roster(extracted: DataFrame) -> DataFrame:
    """Distinct (delivery_id, lab_id, sample_id) of roster blocks with parsed site, event and date."""
    roster = (extracted.filter(F.col("roster_block") & F.col("lab_id").isNotNull()
                               & F.col("sample_id").isNotNull())
              .select("delivery_id", "lab_id", "sample_id", "delivery_style").distinct())
    event = event_from_sample(F.col("sample_id"))
    return roster.select("delivery_id", "lab_id", "sample_id",
                         site_from_sample(F.col("sample_id")).alias("site_name"),
                         event.alias("event_parsed"),
                         datenum_from_event(event).alias("date_num"),
                         "delivery_style")


def _upland_outcome(joined: DataFrame) -> DataFrame:
    matched = F.col("ev_start").isNotNull()
    return joined.select(
        "delivery_id", "lab_id", "sample_id",
        F.when(matched, F.lit(UPLANDS)).otherwise(F.lit(UNRESOLVED)).alias("Protocol"),
        F.col("site_name").alias("SiteName"),
        F.when(matched, F.col("event_parsed")).otherwise(F.lit(UNRESOLVED)).alias("EventName"),
        F.when(matched, F.col("ev_start")).alias("StartDate"))


def match_upland_by_site_date(roster: DataFrame, upland_events: DataFrame) -> DataFrame:
    """Left join on (SiteName, DateNum); an event without a StartDate counts as unmatched."""
    events = upland_events.select(F.col("SiteName").alias("site_name"),
                                  F.col("DateNum").alias("date_num"),
                                  F.col("StartDate").alias("ev_start"))
    rows = roster.filter(F.col("delivery_style") != ID_RANGE)
    return _upland_outcome(rows.join(events, ["site_name", "date_num"], "left"))


def match_upland_by_name(roster: DataFrame, upland_events: DataFrame) -> DataFrame:
    """Left join of id_range roster samples on the parsed event name."""
    events = upland_events.select(F.col("EventName").alias("event_parsed"),
                                  F.col("StartDate").alias("ev_start"))
    rows = roster.filter(F.col("delivery_style") == ID_RANGE)
    return _upland_outcome(rows.join(events, "event_parsed", "left"))


def wetland_sample_events(wetland_soil: DataFrame, wetland_events: DataFrame) -> DataFrame:
    """Chem, EventName, StartDate of each wetland soil label whose event exists."""
    return (wetland_soil.select("EventName", "Chem")
            .join(wetland_events.select("EventName", "StartDate"), "EventName")
            .select("Chem", "EventName", "StartDate"))


def resolve_metadata(upland: DataFrame, wetland: DataFrame) -> DataFrame:
    """Wetland matches override protocol, event and date (even with a null date); site stays parsed."""
    wet = wetland.select(F.col("Chem").alias("sample_id"), F.col("EventName").alias("w_event"),
                         F.col("StartDate").alias("w_start"), F.lit(True).alias("w_hit"))
    joined = upland.join(wet, "sample_id", "left")
    hit = F.coalesce(F.col("w_hit"), F.lit(False))
    start = F.when(hit, F.col("w_start")).otherwise(F.col("StartDate"))
    return joined.select(
        "delivery_id",
        F.col("lab_id").alias("SampleName_Lab"),
        F.col("sample_id").alias("SampleName_Field"),
        F.when(hit, F.lit(WETLANDS)).otherwise(F.col("Protocol")).alias("Protocol"),
        "SiteName",
        F.when(hit, F.col("w_event")).otherwise(F.col("EventName")).alias("EventName"),
        start.alias("StartDate"),
        F.year(start).alias("YearSampled"))


def apply_corrections(metadata: DataFrame, corrections: DataFrame) -> DataFrame:
    """Hand-entered rows replace protocol, site, event and date of the sample they name."""
    fixes = corrections.distinct().select(
        "delivery_id", "SampleName_Lab", "SampleName_Field",
        F.col("Protocol").alias("c_protocol"), F.col("SiteName").alias("c_site"),
        F.col("EventName").alias("c_event"), F.col("StartDate").alias("c_start"),
        F.lit(True).alias("c_hit"))
    joined = metadata.join(fixes, ["delivery_id", "SampleName_Lab", "SampleName_Field"], "left")
    hit = F.coalesce(F.col("c_hit"), F.lit(False))

    def pick(corrected: str, original: str):
        return F.when(hit, F.col(corrected)).otherwise(F.col(original))

    start = pick("c_start", "StartDate")
    return joined.select("delivery_id", "SampleName_Lab", "SampleName_Field",
                         pick("c_protocol", "Protocol").alias("Protocol"),
                         pick("c_site", "SiteName").alias("SiteName"),
                         pick("c_event", "EventName").alias("EventName"),
                         start.alias("StartDate"), F.year(start).alias("YearSampled"))


def unresolved_samples(metadata: DataFrame) -> DataFrame:
    return (metadata.filter(F.col("EventName") == UNRESOLVED)
            .select("delivery_id", "SampleName_Lab", "SampleName_Field", "SiteName")
            .dropDuplicates(["delivery_id", "SampleName_Lab", "SampleName_Field"]))


def samples_under_several_lab_ids(roster: DataFrame) -> DataFrame:
    pairs = roster.select("delivery_id", "sample_id", "lab_id").distinct()
    return (pairs.groupBy("delivery_id", "sample_id")
            .agg(F.array_sort(F.collect_list("lab_id")).alias("lab_ids"),
                 F.count(F.lit(1)).cast("int").alias("n_lab_ids"))
            .filter(F.col("n_lab_ids") >= 2))


def duplicate_dimension_keys(upland_events: DataFrame, wetland_events: DataFrame,
                             wetland_soil: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Keys that occur in two or more rows of a dimension table."""
    keyed = [
        ("upland_events", upland_events.select(F.concat_ws("|", "SiteName", "DateNum").alias("k"))
         .where(F.col("SiteName").isNotNull() & F.col("DateNum").isNotNull())),
        ("wetland_events", wetland_events.select(F.col("EventName").alias("k"))),
        ("wetland_soil", wetland_soil.select(F.col("Chem").alias("k"))),
        ("name_unit_crosswalk", crosswalk.select(F.col("ParameterNative").alias("k"))),
    ]
    out = None
    for name, df in keyed:
        counted = (df.filter(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
                   .filter(F.col("rows") >= 2)
                   .select(F.lit(name).alias("table_name"), F.col("k").alias("key_value"), "rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def delivery_year(delivery_id):
    """Four digits after 'edd-' in the delivery ID; 'archive' for the cumulative archive sheet."""
    return F.when(delivery_id.rlike(r"^edd-[0-9]{4}"), F.substring(delivery_id, 5, 4)).otherwise(
        F.lit("archive"))


def event_match_rate_by_year(metadata: DataFrame) -> DataFrame:
    outcomes = (metadata.select("delivery_id", "SampleName_Lab", "SampleName_Field", "Protocol")
                .distinct().withColumn("delivery_year", delivery_year(F.col("delivery_id"))))
    per = outcomes.groupBy("delivery_year", "Protocol").agg(F.count(F.lit(1)).alias("samples"))
    totals = (outcomes.select("delivery_year", "delivery_id", "SampleName_Lab", "SampleName_Field")
              .distinct().groupBy("delivery_year").agg(F.count(F.lit(1)).alias("all_samples")))
    return (per.join(totals, "delivery_year")
            .select("delivery_year", "Protocol", "samples",
                    (F.col("samples") / F.col("all_samples")).alias("share")))


def late_deliveries(current: DataFrame, metadata: DataFrame, days: int = 365) -> DataFrame:
    received = current.groupBy("delivery_id").agg(F.max("received_at").alias("received_at"))
    sampled = metadata.groupBy("delivery_id").agg(F.max("StartDate").alias("last_sampled"))
    seconds = (F.unix_micros(F.col("received_at").cast("timestamp"))
               - F.unix_micros(F.col("last_sampled").cast("timestamp"))) / 1_000_000
    lag = F.floor(seconds / 86400).cast("int")
    return (received.join(sampled, "delivery_id")
            .filter(F.col("last_sampled").isNotNull())
            .select("delivery_id", "received_at", "last_sampled", lag.alias("lag_days"))
            .filter(F.col("lag_days") > days))


# SQL statement of wetland_sample_events over wetland_soil and wetland_events.
WETLAND_SAMPLE_EVENTS_SQL = """
SELECT s.Chem, s.EventName, e.StartDate
FROM wetland_soil s JOIN wetland_events e ON s.EventName = e.EventName
"""

# SQL statement of duplicate_dimension_keys over the four dimension tables.
DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'upland_events' AS table_name, SiteName || '|' || DateNum AS key_value, count(*) AS "rows"
FROM upland_events WHERE SiteName IS NOT NULL AND DateNum IS NOT NULL
GROUP BY SiteName || '|' || DateNum HAVING count(*) >= 2
UNION ALL
SELECT 'wetland_events', EventName, count(*) FROM wetland_events
WHERE EventName IS NOT NULL GROUP BY EventName HAVING count(*) >= 2
UNION ALL
SELECT 'wetland_soil', Chem, count(*) FROM wetland_soil
WHERE Chem IS NOT NULL GROUP BY Chem HAVING count(*) >= 2
UNION ALL
SELECT 'name_unit_crosswalk', ParameterNative, count(*) FROM name_unit_crosswalk
WHERE ParameterNative IS NOT NULL GROUP BY ParameterNative HAVING count(*) >= 2
"""
