"""Queries with approximate or learned results, checked against exact brute force or held-out data."""

import os
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from edaphic.operators import models
from edaphic.plans import jobs
from edaphic.plans.load import SoilLoad
from edaphic.sources.tables import SoilTables


def _master(data_root):
    return pd.read_parquet(os.path.join(data_root, "sf0.01", "soil_dataset.parquet"))


def test_quantile_ranks_within_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = jobs.parameter_value_quantiles(spark, folder).collect()
    m = _master(data_root)
    m = m[m.Min.notna() & (m.Min != -999)]
    for r in got:
        values = np.sort(m[(m.ParameterDataset == r.ParameterDataset)
                           & (m.UnitDataset == r.UnitDataset)].Min.to_numpy())
        assert r.n == len(values)
        for q, v in zip((0.01, 0.25, 0.5, 0.75, 0.99), (r.p01, r.p25, r.p50, r.p75, r.p99)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_distinct_events_within_two_percent(spark, data_root):
    got = {(r.SiteName, r.YearSampled): r.events
           for r in jobs.distinct_samples_approx(spark, os.path.join(data_root, "sf0.01")).collect()}
    m = _master(data_root)
    m = m[m.YearSampled.notna()]
    exact = m[m.EventName != "TBD"].groupby(["SiteName", "YearSampled"]).EventName.nunique()
    keys = set(map(tuple, m[["SiteName", "YearSampled"]].drop_duplicates().itertuples(index=False)))
    assert set(got) == {(s, int(y)) for s, y in keys}
    for (s, y), n in got.items():
        want = exact.get((s, y), 0)
        assert abs(n - want) <= 0.02 * want


def test_identity_groups_match_union_find(spark, sf_small):
    got = {(r.node, r.node_kind): r.group_id
           for r in jobs.link_sample_identities(spark, sf_small).collect()}
    roster = jobs.build_sample_roster(spark, sf_small).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in roster:
        a, b = find(("lab", r.lab_id)), find(("sample", r.sample_id))
        parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        least = min(text for _, text in nodes)
        for kind, text in nodes:
            want[(text, kind)] = least
    assert got == want


def test_texture_holdout_accuracy(spark, data_root):
    readings = SoilLoad(SoilTables(spark, os.path.join(data_root, "sf0.01"))).readings
    assert models.texture_holdout_accuracy(readings) >= 0.9


def test_crosswalk_suggestions_find_near_names(spark):
    # made-up layout and crosswalk rows for the test
    layouts = spark.createDataFrame(
        [("d1", ["OM(%)", "SAR ", "pH (1:1)"])], "delivery_id string, param_names array<string>")
    crosswalk = spark.createDataFrame(
        [("OM (%)", "%", "OrganicMatter", "%"), ("SAR", "ratio", "SAR", "ratio"),
         ("pH (1:1)", "pH", "pH", "pH"), ("Mn (ppm)", "ppm", "Mn", "mg/kg")],
        "ParameterNative string, UnitNative string, ParameterDataset string, UnitDataset string")
    best = {r.ParameterRaw: r.ParameterNative
            for r in models.suggest_crosswalk(layouts, crosswalk).filter(F.col("rank") == 1).collect()}
    assert best == {"OM(%)": "OM (%)", "SAR ": "SAR"}
