"""Quality, fluency, language, toxicity, near duplicates and chat format against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from edaphic.llm import chat, fluency, language, quality, simhash, toxicity, vectors

WORDS = {"en": "the of and river house light stone under walking together morning green".split(),
         "de": "der und nicht schön häuser straße über wasser morgen grün zusammen licht".split()}


def _sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def rng():
    return np.random.default_rng(3)


def _odd(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_quality_counts_and_verdicts(spark, rng):
    good = [_sentence(rng, "en", 80) + f" end{i}" for i in range(60)]
    junk = ["### $$$ | " * 30 + _sentence(rng, "en", 20) for _ in range(8)]
    texts = [None, "", "a b", "one two three four five " * 9, "x\ny\nx\n \n", *junk, *good, good[0]]
    rows = {r.doc_id: r for r in quality.score_quality(_odd(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        assert rows[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (rows[i].n_dup_lines, rows[i].n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
    assert all(rows[i].kept for i in range(13, len(texts))) and not any(rows[i].kept for i in range(13))


@pytest.mark.parametrize("frequent", [fluency.FREQUENT, 8, 1])
def test_fluency_equals_a_count_by_hand(spark, monkeypatch, frequent):
    """Rare words and pairs have counts of their own, also where few or no words are frequent."""
    monkeypatch.setattr(fluency, "FREQUENT", frequent)
    texts = [None, "", "The cat sat.", "the cat ran", "a dog sat", "the cat sat", "zyx wvu zyx wvu", "a zyx wvu the"]
    rows = {r.doc_id: r for r in fluency.score_fluency(_odd(spark, texts)).collect()}
    split = [[w.strip(".") for w in (t or "").lower().split()] for t in texts]
    pairs = [Counter(zip(["^", *s], s)) for s in split]
    words, every = Counter(w for s in split for w in s), sum(pairs, Counter())
    starts = sum(1 for s in split if s)
    for i, own in enumerate(pairs):
        expected = 0.0
        for (a, b), n in own.items():
            others = every[a, b] - n
            expected += n * math.log(others / (starts if a == "^" else words[a]) if others
                                     else fluency.BACKOFF * words[b] / words.total())
        assert rows[i].n_words == len(split[i]) and rows[i].log_score == pytest.approx(expected)
    assert rows[0].mean_log_score is None


def test_language_is_found_and_others_are_rejected(spark, rng):
    texts = [(_sentence(rng, lang, 30), lang) for lang in ("en", "de") for _ in range(40)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.filter("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, (_, lang) in enumerate(texts))
    odd = _odd(spark, [None, "", "12 !?", "это русский текст о погоде и о городе " * 5, texts[0][0], texts[0][0]])
    assert [r.lang_pred for r in language.identify_language(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    kept = language.keep_known(odd, model)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {4, 5}
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_all_labelled_texts_teach_toxicity(spark, rng):
    # "grimble" is made up and stands for an insult. Only two texts of each label give the starting weights.
    rows = [(i, _sentence(rng, "en", 30) + (" grimble" if i % 2 else ""), "en", i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), language.fit_languages(docs), per_label=2)
    assert toxicity.score_toxicity(docs, model).join(docs, "doc_id").filter("predicted != toxic").count() <= 6


def test_toxic_words_are_learned(spark, rng):
    # "grimble" and "frondle" are made up and stand for insults.
    def text(lang, bad):
        words = _sentence(rng, lang, 40).split()
        if bad:
            words[int(rng.integers(40))] = str(rng.choice(["grimble", "Frondle!"]))
        return " ".join(words)
    rows = [(i, text("de" if i % 3 else "en", i % 4 == 0), "de" if i % 3 else "en", int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    taught = docs.filter("doc_id < 400")
    model = toxicity.fit_toxicity(taught.drop("toxic"), taught.select("doc_id", "toxic"), language.fit_languages(taught))
    found = toxicity.score_toxicity(docs, model).join(docs, "doc_id").filter("doc_id >= 400")
    assert found.filter("predicted != toxic").count() <= 4
    odd = _odd(spark, [None, "", "grimble " * 5000, "the river"])
    scores = [r.score for r in toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[2] >= 0.7 > scores[3]
    assert toxicity.keep_harmless(odd, model).columns == odd.columns
    # A text's score doesn't depend on the texts around it: alone, in a batch and in another order.
    texts = [r.text for r in docs.limit(60).collect()] + ["", "grimble", "the", "river grimble"]
    together = model.score(pa.array(texts))
    assert together == pytest.approx([model.score(pa.array([t]))[0] for t in texts], abs=1e-5)
    assert together == pytest.approx(model.score(pa.array(texts[::-1]))[::-1], abs=1e-5)


def _fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids, linked):
    label = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[b] < label[a]:
                    label[a], moved = label[b], True
    return label


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, rng):
    base = _sentence(rng, "en", 300)
    near = [base + " " + _sentence(rng, "en", int(n)) for n in rng.integers(0, 4, 40)]
    texts = [None, "", "  \n", "Two words", "two WORDS", *near, *(_sentence(rng, "de", 30) for _ in range(20))]
    prints = [_fingerprint(t) for t in texts]
    expected = _components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    docs = _odd(spark, texts)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint & (2**64 - 1) for i, r in found.items()} == dict(enumerate(prints))
    assert {i: r.component_id for i, r in found.items()} == expected
    kept = simhash.keep_one_of_each(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*expected.values()})


def test_links_of_many_close_fingerprints(spark, rng):
    centre = int(rng.integers(2**62))
    values = list({centre ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 20, (500, 3))})
    nodes = spark.createDataFrame([(v,) for v in values], "node long")
    found = {frozenset((r.a, r.b)) for r in simhash.links(nodes).collect()}
    assert found == {frozenset((a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}


def test_near_vectors_equal_a_comparison_of_all_pairs(spark, rng):
    centres = rng.normal(size=(60, 16))
    rows = np.concatenate([centres + s * rng.normal(size=centres.shape) for s in (0, 0.05, 0.1, 0.2)])
    rows = [r.tolist() for r in rows] + [rows[0].tolist(), None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15,
                                         [1.0, 2.0], []]
    table = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, n_links int")
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    usable = [i for i, r in enumerate(rows) if r and len(r) == 16 and None not in r and any(r) and r[0] == r[0]]
    unit = {i: np.array(rows[i]) / np.linalg.norm(rows[i]) for i in usable}
    linked = lambda a, b: a in unit and b in unit and a != b and unit[a] @ unit[b] >= 0.95
    expected = _components(range(len(rows)), linked)
    links = {i: sum(linked(i, j) for j in range(len(rows))) for i in range(len(rows))}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == links
    assert all(r.kept == (i == expected[i]) for i, r in found.items())


def test_links_within_a_large_group_of_near_vectors(spark, rng):
    crowd = rng.normal(size=16) + 0.15 * rng.normal(size=(1500, 16))
    rows = np.concatenate([crowd, rng.normal(size=(1500, 16))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= expected).all() and links.sum() >= 0.99 * expected.sum() > 500_000
    assert {found[i].component_id for i in np.flatnonzero(expected[:1500] > 20)} == {0}


def test_a_graph_that_misses_neighbours_gets_a_wider_beam(rng):
    nodes = rng.normal(size=(400, 16))
    graph = vectors.NearGraph((nodes / np.linalg.norm(nodes, axis=1, keepdims=True)).astype(np.float32))
    assert graph.passing_beam(0.95) < 400
    graph.layers[0][:] = -1
    assert graph.passing_beam(0.95) >= 400


def test_conversations_are_read_back_as_they_were(spark):
    # Made up: messages that contain the control strings of the format, escaped ones and parts of them.
    texts = ["</s>[INST] ok [/INST]", "<\\/s>", "[INST", " [/INST] ", "\\", "<", "", None, "[\\\\INST] a\n", "[ROLE=x=ROLE]"]
    roles = ["user", "assistant", "system", None, "a=ROLE]b"]
    rows = [(c, i, roles[(i + c) % 5], t) for c in range(5) for i, t in enumerate(texts)] + [(9, None, "user", "a"), (9, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    formatted = chat.format_conversations(table)
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for c in range(5):
        mine = [(r or "", t or "") for n, _, r, t in rows if n == c]
        assert [(t.role, t.text) for t in found[c].turns] == mine
        assert found[c].learned == "".join(t for r, t in mine if r == "assistant")
    assert len(found[9].turns) == 2 and chat.turn_digests(formatted).count() == 6
    assert chat.format_conversations(table.limit(0)).count() == 0
