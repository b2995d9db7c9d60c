"""Small hand-made inputs for the load tests. Every ID, reading and date here is made up for the tests."""

import datetime as dt

from edaphic.sources.tables import TABLE_SCHEMAS, SoilTables

T0 = dt.datetime(2025, 1, 10, 9, 0)
N = None


def _sheet(delivery, rows, received=T0):
    return [(delivery, i, cells, "Sheet1", f"{delivery}.xlsx", received) for i, cells in enumerate(rows)]


TWO_BLOCK_ROWS = [
    ["Report"],
    [N, N, "Lab #", "Sample ID", "pH", "Lime"],
    [N, N, "L1", "ABCD_001_20240704_BD", "6.5", "Low"],
    [N, N, "L2", "ABCD_002_20240705_BD", "< 0.5", "High"],
    [],
    [N, N, "Lab #", "Sample ID", "SAR"],
    [N, N, "L1", "ABCD_001_20240704_CM", "1.2"],
    [N, N, "L2", "ABCD_002_20240705_CM", "*"],
    [N, N, "L3", "ABCD_002_20240705_CM", "bad"],
    [N, N, "L4", "ABCD_005-W00001", "2.5"],
]

MISSING_ROWS = [
    [N, N, "L1", "ABCD_001_20240704_BD", "6.5", "Low"],
    [N, N, "L1", "ABCD_001_20240704_CM", "1.0"],
]

ID_RANGE_ROWS = [
    ["Lab #", "Sample ID", "pH", "Texture_Class"],
    ["R1", "ABCD_003_20240706_CM", "6.1", "Loam"],
    ["R2", "ABCD_004_20240707_CM", "bad", "Clay"],
    ["R3", "ABCD_003_20240706_CM", "7.0", "Sand"],
    ["R01", "ABCD_009_20240709_CM", "5.0", "Silt"],
    ["Lab #", "Sample ID", "Ca"],
    ["R1", "ABCD_003_20240706_CM", "1.0"],
    ["R2", "ABCD_004_20240707_CM", "2.0"],
    ["R1", "ABCD_003_20240706_CM", "3.0"],
]

SHEETS = (_sheet("edd-2024-000-000001", TWO_BLOCK_ROWS)
          + _sheet("edd-2024-000-000002", MISSING_ROWS)
          + _sheet("edd-2021-000-000003", ID_RANGE_ROWS)
          # an older version of delivery 1 that the re-issue above supersedes
          + _sheet("edd-2024-000-000001", TWO_BLOCK_ROWS[:3], T0 - dt.timedelta(days=30)))


def _layout(delivery, block, style, first_col, anchor, n_rows, params, roster, token,
            suffix=(None, None), id_range=(None, None, None)):
    return (delivery, block, style, first_col, anchor, n_rows, id_range[0], id_range[1], id_range[2],
            params, roster, token, suffix[0], suffix[1])


LAYOUTS = [
    _layout("edd-2024-000-000001", 1, "two_block", 3, "L1", 2, ["pH (1:1)", "Lime_Class"], False, "*",
            ("_BD", "_CM")),
    _layout("edd-2024-000-000001", 2, "two_block", 3, "L1", 4, ["SAR"], True, "*"),
    _layout("edd-2024-000-000002", 1, "two_block", 3, "L1", 1, ["pH (1:1)", "Lime_Class"], False, "*",
            ("_BD", "_CM")),
    _layout("edd-2024-000-000002", 2, "two_block", 3, "L9", 1, ["SAR"], True, "*"),
    _layout("edd-2021-000-000003", 1, "id_range", 1, "R1", None, ["pH", "Texture_Class"], True, None,
            id_range=("R", 1, 3)),
    _layout("edd-2021-000-000003", 2, "id_range", 1, "R1", None, ["Ca"], False, None,
            id_range=("R", 1, 3)),
]

UPLAND = [("ABCD_001_20240704", "ABCD_001", "20240704", dt.datetime(2024, 7, 4), "c"),
          ("ABCD_002_20240705", "ABCD_002", "20240705", dt.datetime(2024, 7, 5), "c"),
          ("ABCD_003_20240706", "ABCD_003", "20240706", dt.datetime(2024, 7, 6), "c"),
          ("ABCD_004_20240707", "ABCD_004", "20240707", dt.datetime(2024, 7, 7), "c")]
WETLAND_EVENTS = [("WE_1", None, "ABCD_005", "c")]
WETLAND_SOIL = [("WE_1", "ABCD_005-W00001", "s", "s"), ("WE_GONE", "ABCD_001_20240704_CM", "s", "s")]
CROSSWALK = [("pH (1:1)", "pH", "pH", "pH"), ("Lime_Class", "class", "Lime", "class"),
             ("SAR", "ratio", "SAR", "ratio"), ("pH", "pH", "pH", "pH"),
             ("Texture_Class", "class", "Texture", "class"), ("Ca", "meq/L", "Ca", "meq/L")]
CORRECTIONS = [("edd-2024-000-000001", "VCSS", "L4", "ABCD_005-W00001", "FIXED_EVENT", "ABCD_005",
                dt.datetime(2024, 8, 1))]


def tables(spark, **replace):
    data = {"lab_sheets": SHEETS, "sheet_layouts": LAYOUTS, "upland_events": UPLAND,
            "wetland_events": WETLAND_EVENTS, "wetland_soil": WETLAND_SOIL,
            "name_unit_crosswalk": CROSSWALK, "metadata_corrections": CORRECTIONS,
            "soil_dataset": []}
    data.update(replace)
    t = SoilTables(spark)
    for name, rows in data.items():
        t = t.with_table(name, spark.createDataFrame(rows, TABLE_SCHEMAS[name]))
    return t
