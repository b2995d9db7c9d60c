"""The classifier of trusted and unknown texts on held-out texts whose quality is known."""

import numpy as np
import pyarrow as pa
import pytest

from edaphic.llm import trusted_quality as tq

WORDS = "the of and river house light stone under walking together morning green was with from that".split()


@pytest.fixture(scope="module")
def texts():
    """Made up: plain sentences, and junk of three kinds, as pairs of text and quality."""
    rng = np.random.default_rng(2)
    def text(kind):
        words = [*rng.choice(WORDS, int(rng.integers(20, 80))), *(f"x{n}" for n in rng.integers(0, 5000, 10))]
        if kind == "signs":
            return " ".join(w + "%%%" for w in words)
        if kind == "capitals":
            return "!! ".join(words).upper()
        return " ".join([words[0]] * 60 if kind == "repeats" else words)
    kinds = rng.choice(["good", "signs", "capitals", "repeats"], 3000, p=[0.7, 0.1, 0.1, 0.1])
    return [(text(k), int(k == "good")) for k in kinds]


def test_bad_texts_are_found_without_an_example_of_one(spark, texts):
    docs = spark.createDataFrame([(i, *t, "x") for i, t in enumerate(texts)], "doc_id long, text string, quality int, score string")
    taught = docs.filter("doc_id < 2000")
    model = tq.fit_quality(taught, taught.filter("quality = 1 and doc_id < 1000"))
    assert 0.6 < model.prior < 0.8
    found = tq.score_quality(docs, model).join(docs.select("doc_id", "quality"), "doc_id").filter("doc_id >= 2000")
    assert found.filter("predicted != quality").count() <= 20
    odd = pa.array(["", "", texts[0][0], "word " * 300_000, *(t for t, _ in texts[:40])])
    scores = model.score(odd)
    assert scores[0] == scores[1] and scores[3] < tq.THRESHOLD and ((0 <= scores) & (scores <= 1)).all()
    assert scores == pytest.approx([model.score(odd.slice(i, 1))[0] for i in range(len(odd))])
    rows = spark.createDataFrame([(None, None), (1, None), (1, "")], "doc_id long, text string")
    assert {r.score for r in tq.score_quality(rows, model).collect()} == {scores[0]}


def test_without_examples_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = docs.limit(0)
    model = tq.fit_quality(docs, none)
    assert [r.score for r in tq.score_quality(docs, model).collect()] == pytest.approx([tq.THRESHOLD] * 2)
    assert tq.score_quality(none, tq.fit_quality(none, none)).count() == 0
    assert tq.score_quality(docs, tq.fit_quality(docs, docs)).count() == 2


def test_the_prior_is_the_share_of_good_texts():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(2, 1, 40_000), rng.normal(-2, 1, 40_000)
    for share in (0.2, 0.5, 0.9):
        n = int(20_000 * share)
        assert tq.estimate_prior(good[:20_000], np.concatenate([good[20_000:20_000 + n], bad[:20_000 - n]])) == pytest.approx(share, abs=0.05)
