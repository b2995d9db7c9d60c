"""The load's core stages against a plain, row-by-row re-statement in pandas over the same tables."""

import os
import re
from collections import Counter

import numpy as np
import pandas as pd

from edaphic.plans import jobs

CATEGORICAL = ("Lime", "Texture", "Peat")


def _cell(cells, i):
    return cells[i - 1] if 1 <= i <= len(cells) else None


def _current(folder):
    sh = pd.read_parquet(os.path.join(folder, "lab_sheets.parquet"))
    sh = sh.dropna(subset=["delivery_id", "row_idx", "cells"])
    latest = sh.groupby("delivery_id").received_at.max().rename("latest")
    sh = sh.join(latest, on="delivery_id")
    return sh[sh.received_at == sh.latest].drop_duplicates(["delivery_id", "row_idx"])


def _locate(sh, lay):
    out = []
    for did, g in sh.groupby("delivery_id"):
        blocks = lay[lay.delivery_id == did].sort_values("block_no")
        if blocks.empty:
            continue
        rows = sorted(zip(g.row_idx, g.cells))
        last = max(r for r, _ in rows)
        if blocks.layout_style.iloc[0] == "id_range":
            b1 = blocks.iloc[0]
            occ = [r for r, c in rows if _cell(c, b1.first_col) == b1.anchor_lab_id]
            first, second = (occ + [None, None])[:2]
            for k, b in enumerate(blocks.itertuples()):
                if k == 0:
                    span = (first, None if second is None else second - 1)
                elif k == 1 and first is not None and second is not None:
                    span = (second, last)
                else:
                    span = (None, None)
                out.append((did, b.block_no) + span)
            continue
        start = 0
        for b in blocks.itertuples():
            anchor = None
            if start is not None:
                anchor = next((r for r, c in rows
                               if r >= start and _cell(c, b.first_col) == b.anchor_lab_id), None)
            start = None if anchor is None or pd.isna(b.n_rows) else anchor + b.n_rows
            end = None if anchor is None or pd.isna(b.n_rows) else anchor + b.n_rows - 1
            out.append((did, b.block_no, anchor, end))
    return out


def test_locate_extract_and_master_rows(spark, sf_small):
    sh = _current(sf_small)
    lay = pd.read_parquet(os.path.join(sf_small, "sheet_layouts.parquet")).drop_duplicates(
        ["delivery_id", "block_no"])
    located = _locate(sh, lay)
    got = jobs.locate_block_anchors(spark, sf_small).collect()
    as_int = (lambda v: None if v is None or pd.isna(v) else int(v))
    assert Counter((r.delivery_id, r.block_no, r.anchor_row, r.end_row) for r in got) == Counter(
        (d, b, as_int(a), as_int(e)) for d, b, a, e in located)

    spans = {(d, b): (a, e) for d, b, a, e in located}
    first = lay.sort_values("block_no").groupby("delivery_id").first()
    rows_by = {k: g for k, g in sh.groupby("delivery_id")}
    ext = []
    for b in lay.itertuples():
        a, e = spans.get((b.delivery_id, b.block_no), (None, None))
        if a is None or e is None:
            continue
        st = first.loc[b.delivery_id]
        g = rows_by[b.delivery_id]
        for r in g[(g.row_idx >= a) & (g.row_idx <= e)].itertuples():
            lab = _cell(r.cells, b.first_col)
            if st.layout_style == "id_range":
                m = (re.fullmatch(re.escape(st.id_prefix) + r"(0|[1-9][0-9]*)", lab)
                     if lab is not None else None)
                if not m or not st.id_first <= int(m.group(1)) <= st.id_last:
                    continue
            s = _cell(r.cells, b.first_col + 1)
            if s is not None and b.suffix_from is not None and b.suffix_to is not None:
                s = s.replace(b.suffix_from, b.suffix_to)
            readings = tuple(_cell(r.cells, b.first_col + 2 + i) for i in range(len(b.param_names)))
            ext.append((b.delivery_id, b.block_no, r.row_idx, lab, s, readings, b.roster_block,
                        st.layout_style, b.nodata_token, tuple(b.param_names)))
    got = jobs.extract_block_rows(spark, sf_small).collect()
    assert Counter((r.delivery_id, r.block_no, r.row_idx, r.lab_id, r.sample_id, tuple(r.readings))
                   for r in got) == Counter(x[:6] for x in ext)

    up = pd.read_parquet(os.path.join(sf_small, "upland_events.parquet"))
    we = pd.read_parquet(os.path.join(sf_small, "wetland_events.parquet"))
    ws = pd.read_parquet(os.path.join(sf_small, "wetland_soil.parquet"))
    roster = {(d, lab, s, style) for d, _, _, lab, s, _, rb, style, _, _ in ext
              if rb and lab is not None and s is not None}
    meta = []
    for d, lab, s, style in roster:
        site, event = s[:8], "_".join(s.split("_")[:3])
        date = event.split("_")[2] if len(event.split("_")) >= 3 else ""
        ev = up[up.EventName == event] if style == "id_range" else up[(up.SiteName == site)
                                                                          & (up.DateNum == date)]
        uplands = [("VCSS", event) if not pd.isna(e.StartDate) else ("TBD", "TBD")
                   for e in ev.itertuples()] or [("TBD", "TBD")]
        wet = ws[ws.Chem == s].merge(we[["EventName", "StartDate"]], on="EventName")
        for u in uplands:
            if len(wet):
                meta += [(d, s, "WEI", w.EventName) for w in wet.itertuples()]
            else:
                meta.append((d, s) + u)
    by_sample = {}
    for d, s, protocol, event in meta:
        by_sample.setdefault((d, s), []).append((protocol, event))

    cw = pd.read_parquet(os.path.join(sf_small, "name_unit_crosswalk.parquet"))
    labels = {}
    for c in cw.itertuples():
        labels.setdefault(c.ParameterNative, []).append(c.ParameterDataset)
    want = Counter()
    for d, b, row, _, s, readings, _, style, token, params in ext:
        for i, v in enumerate(readings):
            if v is None:
                continue
            value = v
            if style != "id_range":
                value = (v.replace(token, "ND") if token else v).replace(" ", "")
                if value == "ND":
                    continue
            categorical = params[i].startswith(CATEGORICAL)
            text = v.strip(" ")
            if not categorical and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
                continue
            low = -999.0 if categorical else float(text)
            metas = by_sample.get((d, s), [])
            if not metas and style != "id_range":
                continue
            for protocol, event in metas or [(None, None)]:
                for dataset in labels.get(params[i], [None]):
                    want[(d, b, row, i + 2, protocol, event, dataset, value, low)] += 1
    got = jobs.build_master_rows(spark, sf_small).collect()
    assert Counter((r.delivery_id, r.block_no, r.row_idx, r.col_idx, r.Protocol, r.EventName,
                    r.ParameterDataset, r.Value, r.Min) for r in got) == want
    assert sum(want.values()) > 0 and not np.isnan(sum(k[8] for k in want))
