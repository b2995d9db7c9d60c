"""Suggested repairs, merged reviews, relabelling and censored summaries against plain re-statements. All IDs,
dates and readings are made up."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from edaphic.operators import master_stats, repairs, reviews
from edaphic.sources import exports, master
from edaphic.sources.tables import SOIL_DATASET, SoilTables

DAY = dt.datetime


def _distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_ids_one_edit_apart_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    known = sorted({"".join(rng.choices("aAé😀 1", k=rng.randint(0, 5))) for _ in range(150)})
    asked = sorted({"".join(rng.choices("aAé😀 1", k=rng.randint(0, 5))) for _ in range(150)})
    found = repairs.one_edit_apart(spark.createDataFrame([("x", a) for a in asked] + [("y", "a")], "kind string, text string"),
                                   spark.createDataFrame([("x", k) for k in known], "kind string, suggestion string"))
    assert sorted((r.text, r.suggestion) for r in found.collect()) == sorted((a, k) for a in asked for k in known if _distance_is_one(a, k))


def test_long_ids_one_edit_apart_are_found_by_few_keys(spark):
    rng = random.Random(5)
    known = ["".join(rng.choices("ab_1", k=rng.randint(6, 20))) for _ in range(40)]
    asked = [k[:i] + c + k[i + n:] for k in known for i in (0, len(k) // 2, len(k) - 1, len(k)) for c, n in (("", 1), ("é", 0), ("é", 1), ("é", 2))]
    texts = spark.createDataFrame([("x", a) for a in asked], "kind string, text string")
    found = repairs.one_edit_apart(texts, spark.createDataFrame([("x", k) for k in known], "kind string, suggestion string"))
    assert {(r.text, r.suggestion) for r in found.collect()} == {(a, k) for a in asked for k in known if _distance_is_one(a, k)}
    assert texts.filter(F.size(repairs._edit_keys("text")) > F.char_length("text") + 2).isEmpty()


def test_suggested_sample_ids(spark):
    key = "delivery_id string, SampleName_Lab string, SampleName_Field string, SiteName string"
    unresolved = spark.createDataFrame([("d", "L1", "ABCD_001_20240705_CM", "ABCD_001"), ("d", "L2", "ABCD_001-W12345 ", "ABCD_001"),
                                        ("r", "R1", "ABCD_002_2024070_CM", "ABCD_002"), ("d", "L3", "zzz", "zzz")], key)
    styles = spark.createDataFrame([("d", "two_block"), ("r", "id_range")], "delivery_id string, layout_style string")
    events = spark.createDataFrame([("E1", "ABCD_001", "20240706", DAY(2024, 7, 6)), ("E2", "ABCD_001", "20240715", DAY(2024, 7, 15)),
                                    ("E2", "ABCD_001", "20240715", DAY(2024, 7, 15)), ("E3", "ABCD_001", "20240700", None),
                                    ("ABCD_002_20240701", "X", "1", DAY(2024, 7, 1))],
                                   "EventName string, SiteName string, DateNum string, StartDate timestamp_ntz")
    wetland = spark.createDataFrame([("ABCD_001-W12345",), (None,)], "Chem string")
    found = repairs.suggest_sample_ids(unresolved, styles, events, wetland).collect()
    assert sorted((r.SampleName_Lab, r.source, r.suggestion, r.n_suggestions) for r in found) == [
        ("L1", "upland", "ABCD_001_20240706", 2), ("L1", "upland", "ABCD_001_20240715", 2),
        ("L2", "wetland", "ABCD_001-W12345", 1), ("R1", "upland", "ABCD_002_20240701", 1)]


def test_nearest_events_equal_a_search_of_all_events(spark):
    rng = random.Random(8)
    dates = [dt.date(2023, 12, 20) + dt.timedelta(days=rng.randrange(60)) for _ in range(60)]
    samples = [("d", f"L{i}", f"SITE_00{i % 3}_{d:%Y%m%d}_CM", f"SITE_00{i % 3}") for i, d in enumerate(dates)]
    samples += [("d", "bad", "SITE_000_20240230_CM", "SITE_000"), ("d", "short", "SITE_000", "SITE_000")]
    events = [(f"E{i}", f"SITE_00{i % 3}", DAY(2023, 12, 15, i % 24) + dt.timedelta(days=rng.randrange(70))) for i in range(25)]
    events += [events[0], ("none", "SITE_000", None)]
    key = "delivery_id string, SampleName_Lab string, SampleName_Field string, SiteName string"
    table = spark.createDataFrame(events, "EventName string, SiteName string, StartDate timestamp_ntz")
    for days in (7, 2):
        expected = set()
        for (_, lab, _, site), day in zip(samples, dates):
            apart = {(e, (s.date() - day).days) for e, at, s in events if at == site and s and abs((s.date() - day).days) <= days}
            least = min((abs(n) for _, n in apart), default=None)
            expected |= {(lab, e, n) for e, n in apart if abs(n) == least}
        rows = repairs.nearest_events(spark.createDataFrame(samples, key), table, days).collect()
        assert len(rows) == len(expected) and {(r.SampleName_Lab, r.EventName, r.days_apart) for r in rows} == expected


def test_fixes_are_planned_as_a_plain_greedy_search_does(spark):
    rng = random.Random(3)
    needs = {f"d{i}": {("event", f"e{rng.randrange(25)}") for _ in range(rng.randint(1, 5))} for i in range(40)}
    waiting, step, steps, released = {d: set(n) for d, n in needs.items()}, 0, {}, {}
    while waiting:
        step += 1
        least = min(map(len, waiting.values()))
        made = set().union(*(n for n in waiting.values() if len(n) == least))
        steps |= {f: step for f in made}
        waiting = {d: n - made for d, n in waiting.items()}
        released |= {d: step for d, n in waiting.items() if not n}
        waiting = {d: n for d, n in waiting.items() if n}
    expected = {(*f, s, sum(f in n for n in needs.values()), sum(f in n and released[d] == s for d, n in needs.items()))
                for f, s in steps.items()}
    table = spark.createDataFrame([(d, *f) for d, n in needs.items() for f in n], "delivery_id string, fix_kind string, fix_value string")
    rows = repairs.plan_fixes(table).select("fix_kind", "fix_value", "step", "n_deliveries", "n_released").collect()
    assert len(rows) == len(steps) and {tuple(r) for r in rows} == expected
    assert repairs.plan_fixes(table.limit(0)).count() == 0


def test_edits_and_new_events_are_both_kept(spark):
    kind = ("delivery_id string, SampleName_Lab string, SampleName_Field string, Protocol string, SiteName string, "
            "EventName string, StartDate timestamp_ntz")
    today = spark.createDataFrame([("d", "1", "a", "VCSS", "S", "E", DAY(2024, 7, 4)), ("d", "2", "b", "TBD", "S", "TBD", None),
                                   ("d", "3", "c", "VCSS", "S", "E", DAY(2024, 7, 4)), ("d", "3", "c", "VCSS", "S", "E", DAY(2024, 7, 4))], kind)
    edited = spark.createDataFrame([("d", "1", "a", "TBD", "T", "mine", None), ("d", "2", "b", "VCSS", "S", "mine", DAY(2024, 8, 1)),
                                    ("d", "9", "z", "VCSS", "S", "mine", None)], kind)
    compared = reviews.compare_edits(today, reviews.exported_unresolved(today), edited)
    rows = {r.SampleName_Lab: tuple(r)[3:] for r in reviews.merge_edits(compared).collect()}
    assert rows == {"1": ("VCSS", "T", "mine", DAY(2024, 7, 4), ["EventName", "SiteName"], ["EventName"]),
                    "2": ("VCSS", "S", "mine", DAY(2024, 8, 1), ["EventName", "Protocol", "StartDate"], []),
                    "3": ("VCSS", "S", "E", DAY(2024, 7, 4), [], [])}
    assert [tuple(r)[2:] for r in reviews.conflict_report(compared).collect()] == [("a", "EventName", "TBD", "mine", "E")]


def _master(spark, rows):
    """Master rows from (site, value, min, flag); the other columns are filled alike."""
    fill = {"StartDate": None, "YearSampled": 2020, "ParameterRaw": "p", "ParameterDataset": "pH", "UnitDataset": "u", "UnitRaw": "u",
            "delivery_id": "h", "block_no": 1, "col_idx": 2, "loaded_at": None}
    made = [{**fill, "result_id": i, "row_idx": i, **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in SOIL_DATASET.fields) for r in made], SOIL_DATASET)


@pytest.mark.parametrize("readings, expected", [
    (["2", "4", "<3"], (2, 1, 2.0, 8 / 3)),
    (["5", "5", "7"], (3, 0, 5.0, 17 / 3)),
    (["<1", "< 2", "3"], (1, 2, None, 3 / 3 + 2 / 3 * 1)),
    (["<1", "<9"], (0, 2, None, None)),
    (["1", "2", "3", "<2", "<2"], (3, 2, 1.0, 3 / 5 + 2 * 0.8 / 4 + 1 * 0.6))])
def test_summaries_with_readings_below_the_limit(spark, readings, expected):
    rows = [{"SiteName": "S", "Value": v, "Min": None if "<" in v else float(v), "DataFlag": "Null"} for v in readings]
    rows += [{"SiteName": "S", "Value": "Loam", "Min": -999.0, "DataFlag": "Null"}, {"SiteName": "S", "Value": "x", "Min": None, "DataFlag": "Null"}]
    table = _master(spark, rows)
    table = table.unionByName(table.withColumn("result_id", F.col("result_id") + 100))  # copies count once
    found = master_stats.site_summary_with_nondetects(table).first()
    assert tuple(found)[3:] == pytest.approx(expected)


def test_lookups_from_text_exports(spark, tmp_path):
    (tmp_path / "upland_events").write_text(
        'EventName,SiteName,DateNum,StartDate,Comments\nE1,S1,020240704 ,7/4/2024,"a, ""b""\nc"\nE2,S1,1,2/30/2024,\nE3,S1,2,,""\n', "utf-8")
    tables = exports.with_exports(SoilTables(spark), f"file:{tmp_path}", ("upland_events",))
    rows = tables.upland_events.orderBy("EventName").collect()
    assert [(r.DateNum, r.StartDate, r.Comments) for r in rows] == [
        ("020240704 ", DAY(2024, 7, 4), 'a, "b"\nc'), ("1", None, None), ("2", None, "")]
    bad = exports.unreadable_dates(spark, f"file:{tmp_path}", ("upland_events",)).collect()
    assert [tuple(r) for r in bad] == [("upland_events", "StartDate", "2/30/2024", 1)]
