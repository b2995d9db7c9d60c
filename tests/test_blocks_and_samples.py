from pyspark.sql import functions as F

from edaphic.operators import blocks as BL
from edaphic.plans.load import SoilLoad
from tests import fixtures


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_current_version_only(spark):
    load = SoilLoad(fixtures.tables(spark))
    cur = load.current.filter(F.col("delivery_id") == "edd-2024-000-000001")
    assert cur.count() == len(fixtures.TWO_BLOCK_ROWS)
    assert {r.received_at for r in cur.collect()} == {fixtures.T0}


def test_locate_shared_and_missing_and_id_range(spark):
    load = SoilLoad(fixtures.tables(spark))
    got = _rows(load.located_layouts, "delivery_id", "block_no", "anchor_row", "end_row")
    assert got == [("edd-2021-000-000003", 1, 1, 5), ("edd-2021-000-000003", 2, 6, 8),
                   ("edd-2024-000-000001", 1, 2, 3), ("edd-2024-000-000001", 2, 6, 9),
                   ("edd-2024-000-000002", 1, 0, 0), ("edd-2024-000-000002", 2, None, None)]
    assert _rows(load.missing_anchors, "delivery_id", "block_no") == [("edd-2024-000-000002", 2)]


def test_extract_range_filter_and_suffix(spark):
    load = SoilLoad(fixtures.tables(spark))
    ext = load.extracted
    ranged = _rows(ext.filter(F.col("delivery_id") == "edd-2021-000-000003"), "block_no", "row_idx")
    assert ranged == [(1, 1), (1, 2), (1, 3), (2, 6), (2, 7), (2, 8)]
    first = ext.filter((F.col("delivery_id") == "edd-2024-000-000001") & (F.col("block_no") == 1))
    assert _rows(first, "sample_id") == [("ABCD_001_20240704_CM",), ("ABCD_002_20240705_CM",)]
    padded = ext.filter((F.col("delivery_id") == "edd-2024-000-000001") & (F.col("row_idx") == 9))
    assert padded.first().readings == ["2.5"]


def test_split_at_repeated_anchor_keeps_third_in_block_two(spark):
    load = SoilLoad(fixtures.tables(spark))
    kept = BL.id_range_rows(load.current, load.layouts)
    assert _rows(kept, "row_idx") == [(1,), (2,), (3,), (6,), (7,), (8,)]
    split = BL.split_at_repeated_anchor(kept, load.layouts)
    assert _rows(split, "row_idx", "block_no") == [(1, 1), (2, 1), (3, 1), (6, 2), (7, 2), (8, 2)]
    above = spark.createDataFrame([("edd-2021-000-000003", 0, "R2", 2)], kept.schema).unionByName(kept)
    assert split.exceptAll(BL.split_at_repeated_anchor(above, load.layouts)).isEmpty()
    assert BL.split_at_repeated_anchor(above, load.layouts).count() == 6
    once = kept.filter("row_idx < 6")
    assert BL.split_at_repeated_anchor(once, load.layouts).isEmpty()


def test_metadata_precedence_and_multiplication(spark):
    load = SoilLoad(fixtures.tables(spark))
    meta = load.metadata.filter(F.col("delivery_id") == "edd-2024-000-000001")
    got = _rows(meta, "SampleName_Lab", "Protocol", "EventName", "YearSampled")
    assert got == [("L1", "VCSS", "ABCD_001_20240704", 2024), ("L2", "VCSS", "ABCD_002_20240705", 2024),
                   ("L3", "VCSS", "ABCD_002_20240705", 2024), ("L4", "WEI", "WE_1", None)]
    wet = meta.filter(F.col("SampleName_Lab") == "L4").first()
    assert wet.SiteName == "ABCD_005" and wet.StartDate is None
    fixed = load.corrected_metadata.filter(F.col("SampleName_Lab") == "L4").first()
    assert (fixed.EventName, fixed.YearSampled) == ("FIXED_EVENT", 2024)


def test_unmatched_event_is_tbd(spark):
    upland = [r for r in fixtures.UPLAND if r[1] != "ABCD_002"]
    upland.append(("ABCD_002_20240705", "ABCD_002", "20240705", None, "no date"))
    load = SoilLoad(fixtures.tables(spark, upland_events=upland))
    tbd = _rows(load.unresolved, "delivery_id", "SampleName_Lab")
    assert tbd == [("edd-2024-000-000001", "L2"), ("edd-2024-000-000001", "L3")]
