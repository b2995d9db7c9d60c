from pyspark.sql import functions as F

from edaphic.functions import ids, values


def test_sample_id_parsing(spark):
    rows = [("ABCD_001_20240704_BD",), ("ABCD_001-W12345",), ("SUM-BDZK-P7-2015-048",),
            ("ABCD_001_20240704_CM ",), ("A_B",)]
    df = spark.createDataFrame(rows, "s string").select(
        "s",
        ids.harmonize_suffix(F.col("s"), F.lit("_BD"), F.lit("_CM")).alias("fixed"),
        ids.site_from_sample(F.col("s")).alias("site"),
        ids.event_from_sample(F.col("s")).alias("event"),
        ids.datenum_from_event(ids.event_from_sample(F.col("s"))).alias("date"))
    got = {r.s: (r.fixed, r.site, r.event, r.date) for r in df.collect()}
    assert got["ABCD_001_20240704_BD"] == ("ABCD_001_20240704_CM", "ABCD_001", "ABCD_001_20240704",
                                           "20240704")
    assert got["ABCD_001-W12345"][1:] == ("ABCD_001", "ABCD_001-W12345", "")
    assert got["SUM-BDZK-P7-2015-048"][2:] == ("SUM-BDZK-P7-2015-048", "")
    assert got["ABCD_001_20240704_CM "][2:] == ("ABCD_001_20240704", "20240704")
    assert got["A_B"][2:] == ("A_B", "")


def test_lab_number_range(spark):
    rows = ["R61", "R62", "R062", "R136", "R137", "Lab #", "R 70", "R70x", "r70", "R0", None]
    df = spark.createDataFrame([(r,) for r in rows], "lab string")
    n = ids.lab_number(F.col("lab"), F.lit("R"))
    kept = [r.lab for r in df.filter(n.between(62, 136)).collect()]
    assert kept == ["R62", "R136"]
    zero = df.filter(n == 0).collect()
    assert [r.lab for r in zero] == ["R0"]


def test_nodata_and_spaces(spark):
    cases = [("*", "*", "ND"), (" * ", "*", "ND"), ("ND", "*", "ND"), ("5.2*", "*", "5.2ND"),
             ("**", "*", "NDND"), ("Sandy Loam", "*", "SandyLoam"), (" ", "*", ""),
             ("***NA", "|NA|***NA", "***NA"), ("NA", "NA|n/a", "NA"), ("a b", None, "a b")]
    df = spark.createDataFrame(cases, "v string, token string, want string")
    got = df.select("want", values.strip_spaces(values.mark_nodata(F.col("v"), F.col("token")))
                    .alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_plain_decimal(spark):
    good = ["6.5", "-1", "+0.25", "26", "007"]
    bad = ["<0.5", ">140", "5.2*", "1d", "", "NaN", "Infinity", "6,5", "1e5", ".5", "5.", "5\n"]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    ok = {r.v: r.ok for r in df.select("v", values.is_plain_decimal(F.col("v")).alias("ok")).collect()}
    assert all(ok[v] for v in good)
    assert not any(ok[v] for v in bad)


def test_categorical_prefix_is_case_sensitive(spark):
    df = spark.createDataFrame([("Lime_Class",), ("Texture Class",), ("Peat",), ("lime",), ("pH",)],
                               "p string")
    got = [r.c for r in df.select(values.is_categorical(F.col("p")).alias("c")).collect()]
    assert got == [True, True, True, False, False]


def test_nondetect_limit(spark):
    df = spark.createDataFrame([("<0.5",), ("< 0.5",), (">100",), ("<",), ("<1.2.3",)], "v string")
    got = [r.l for r in df.select(values.nondetect_limit(F.col("v")).alias("l")).collect()]
    assert got == ["0.5", None, None, None, None]


def test_cells_come_back_from_text(spark):
    cells = [None, "null", 'a"\\b', "\u0001\t\n", "", "1e5", "é"]
    rows = spark.createDataFrame([(cells,), ([],), (None,)], "cells array<string>")
    moved = rows.select(values.as_text(F.col("cells")).alias("cells")).repartition(1)
    got = [r[0] for r in moved.select(values.from_text(F.col("cells"))).collect()]
    assert sorted(got, key=str) == sorted([cells, [], None], key=str)
