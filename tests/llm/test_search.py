"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from edaphic.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranking(docs, items, best):
    """item -> (document id, score) of its best documents, by the definition of a score."""
    split = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(1 for _, t in split if t)
    total = sum(t.total() for _, t in split)
    holding = Counter(w for _, t in split for w in t)
    found = {}
    for item, text in items:
        rows = []
        for i, own in split:
            score = 0
            for word in set(_terms(text)) & own.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
                length = 50 + 50 * own.total() * n_docs // total
                score += weight * (1_000_000_000 * own[word] // (1000 * own[word] + 20 * length))
            if score > 0:
                rows.append((-score, i is None, i or 0))
        found[item] = [(None if missing else i, -score) for score, missing, i in sorted(rows)[:best]]
    return {k: v for k, v in found.items() if v}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(300)] + ["Über", "naïve", "x-ray", "A1"])
    chance = 1 / np.arange(1, len(words) + 1)
    made = [" ".join(rng.choice(words, int(n), p=chance / chance.sum())) for n in rng.integers(1, 120, 700)]
    return [None, "", " -- !", *made, *made[:40], *[made[7]] * 90, "W3 w3,W3 über " * 400]


@pytest.mark.parametrize("slice_bytes, at_once", [(6_000_000, 1_000_000), (20_000, 1_000)])
def test_ranks_equal_a_scoring_of_all_documents(spark, monkeypatch, texts, slice_bytes, at_once):
    monkeypatch.setattr(search, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(search, "PART_POSTINGS", at_once)
    monkeypatch.setattr(search, "BLOCK", 8)
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[9])]
    items = [(k, texts[3 + 11 * k]) for k in range(30)] + [(90, None), (91, "unknown"), (92, "w3 W3 w250"), (93, texts[20])]
    # Extra columns that share names with those of the result.
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id int, text string, score string, rank int").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in [*items, items[0]]], "item_id long, text string, doc_id string")
    found = {}
    for r in search.best_documents(table, asked, best=20).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == _ranking(docs, items, 20)


def test_most_blocks_are_skipped_without_loss(texts):
    docs = pa.array([t or "" for t in texts])
    items = search.Items.of([0], pa.array(["w3 w200 w250 w280"]))
    found = search.postings(docs, items.vocabulary)
    holding = np.bincount(found.term, minlength=len(items.vocabulary))
    searcher = search.Searcher(items, search.Collection.of(int((found.n_terms > 0).sum()), int(found.n_terms.sum()), holding), 5)
    searcher.add(docs, np.arange(len(docs)))
    searcher.search_waiting()
    assert searcher.scored < holding.max() / 2


def test_items_in_groups_and_empty_tables(spark, monkeypatch, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(k, texts[3 + k]) for k in range(12)], "item_id long, text string")
    whole = search.best_documents(docs, items)
    monkeypatch.setattr(search, "GROUP_WORDS", 200)
    assert search.best_documents(docs, items).exceptAll(whole).isEmpty() and whole.count() == 12 * 50
    assert search.best_documents(docs.limit(0), items).isEmpty() and search.best_documents(docs, items.limit(0)).isEmpty()
