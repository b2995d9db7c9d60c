"""Compare jobs with their SQL statements, run by DuckDB over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from edaphic.operators import master_stats, samples
from edaphic.plans import jobs
from edaphic.sources import master, sheets

TABLES = ["lab_sheets", "sheet_layouts", "upland_events", "wetland_events", "wetland_soil",
          "name_unit_crosswalk", "metadata_corrections", "soil_dataset"]

CASES = {
    "ingest_lab_sheets": sheets.CURRENT_SHEET_SQL,
    "duplicate_ingest_report": sheets.DUPLICATE_INGEST_SQL,
    "wetland_sample_events": samples.WETLAND_SAMPLE_EVENTS_SQL,
    "duplicate_dimension_keys": samples.DUPLICATE_DIMENSION_KEYS_SQL,
    "master_duplicate_rows": master.MASTER_DUPLICATE_ROWS_SQL,
    "site_parameter_summary": master_stats.SITE_PARAMETER_SUMMARY_SQL,
    "reading_outliers": master_stats.READING_OUTLIERS_SQL,
    "site_year_trend": master_stats.SITE_YEAR_TREND_SQL,
    "crosswalk_coverage_report": master_stats.CROSSWALK_COVERAGE_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, path).collect())
    want = _duck(path, CASES[name])
    assert got == want
