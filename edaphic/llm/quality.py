"""Document quality by weak supervision.

Simple rules about a text vote "good" or "bad" or abstain. Nobody says which rules to trust: expectation-
maximisation estimates, from the votes of the whole corpus, how often each rule is right about good and
about bad documents, and turns a document's votes into the probability that it is good. One doubtful
rule then no longer discards a document, and one reliable rule suffices to.

Words are runs of characters other than ASCII white space. A null text has no words, so all its counts
are 0; it fails the basic test and isn't kept. Repeated rows count as often as they occur. Columns other
than the id and the text are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edaphic.llm.batches import list_counts, text_slices, totals

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words",
          "n_letter_words")
#: Rule: numerator, denominator, the share up to which it votes good, the share from which it votes bad.
#: Between the two, and where the denominator is 0, it abstains.
SHARE_RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.10),
    "repeated_windows": ("n_repeat_words", "n_words", 0.05, 0.20),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.10, 0.30),
    "capitals": ("n_capital_words", "n_words", 0.10, 0.30),
    "word_length": ("word_chars", "n_words", 12.0, 20.0),
    "no_letters": ("n_other_words", "n_words", 0.08, 0.25),
}


def _repeated(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Marks the words that lie in a window of WINDOW words found again in the same document."""
    marks = np.zeros(len(codes) + 1, np.int64)
    n = len(codes) - WINDOW + 1
    if n <= 1:
        return marks[:-1].astype(bool)
    inside = np.flatnonzero(doc[:n] == doc[WINDOW - 1:])
    key = doc[inside].astype(np.uint64)
    for i in range(WINDOW):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[inside + i].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    a, b = inside[order[:-1]], inside[order[1:]]
    same = key[order[:-1]] == key[order[1:]]
    a, b = a[same], b[same]
    equal = doc[a] == doc[b]
    for i in range(WINDOW):
        equal &= codes[a + i] == codes[b + i]
    starts = np.unique(np.concatenate([a[equal], b[equal]]))
    marks[starts] += 1
    marks[starts + WINDOW] -= 1
    return np.cumsum(marks)[:-1] > 0


def count_text(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each text."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    doc = np.repeat(np.arange(len(texts)), list_counts(words))
    codes = np.asarray(coded.indices)
    distinct = coded.dictionary
    real = np.asarray(pc.binary_length(distinct))[codes] > 0 if len(codes) else np.zeros(0, bool)
    doc, codes = doc[real], codes[real]
    n_words = np.bincount(doc, minlength=len(texts))

    def summed(per_word) -> np.ndarray:
        return totals(np.asarray(per_word, dtype=np.int64)[codes], n_words)

    lines = pc.split_pattern(texts, "\n")
    line_doc = np.repeat(np.arange(len(texts)), list_counts(lines))
    line = lines.flatten().dictionary_encode()
    wordy = np.asarray(pc.match_substring_regex(line.dictionary, r"[^\x20\x09-\x0D]"), dtype=bool)
    line_code = np.asarray(line.indices).astype(np.int64)
    line_doc, line_code = line_doc[wordy[line_code]], line_code[wordy[line_code]]
    n_lines = np.bincount(line_doc, minlength=len(texts))
    once = np.unique(line_doc * (len(line.dictionary) + 1) + line_code) // (len(line.dictionary) + 1)
    upper = np.asarray(pc.utf8_is_upper(distinct), dtype=bool) & (np.asarray(pc.utf8_length(distinct)) > 1)
    return {
        "n_words": n_words,
        "word_chars": summed(pc.utf8_length(distinct)),
        "n_symbols": summed(pc.count_substring_regex(distinct, r"[#*$%&|<>]")),
        "n_dup_lines": n_lines - np.bincount(once, minlength=len(texts)),
        "n_repeat_words": totals(_repeated(codes, doc).astype(np.int64), n_words),
        "n_lines": n_lines,
        "n_capital_words": summed(upper),
        "n_letter_words": summed(pc.match_substring_regex(distinct, r"\pL")),
    }


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column and the counts named in COUNTS, all long."""

    def run(batches):
        for part, texts in text_slices(batches):
            counts = count_text(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], ["id", *COUNTS])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)).withColumnRenamed(
        "id", id_col)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the counts of a text: 1 good, -1 bad, 0 abstains."""
    other = F.col("n_words") - F.col("n_letter_words")
    votes = {}
    for rule, (part, whole, good, bad) in SHARE_RULES.items():
        share = (other if part == "n_other_words" else F.col(part)) / F.nullif(F.col(whole), F.lit(0))
        votes[rule] = F.when(share >= bad, -1).when(share <= good, 1).otherwise(0)
    votes["length"] = F.when(F.col("n_words") < MIN_WORDS, -1).when(F.col("n_words") >= 50, 1).otherwise(0)
    return votes


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, max_passes: int = 500) -> tuple[float, np.ndarray]:
    """The share of good documents, and for each rule how often it is right about good and about bad ones.

    ``votes`` has a row for each combination of votes found, ``counts`` how many documents have it. The
    estimates start from rules that rarely accuse a good document and overlook most bad ones, and are
    smoothed as if a tenth as many more documents had been seen that fit this."""
    right = np.tile([0.995, 0.30], (votes.shape[1], 1))
    seen = 0.1 * counts.sum()
    prior, start = 0.8, right.copy()
    for _ in range(max_passes):
        good = posterior(votes, prior, right)
        weight = np.stack([good * counts, (1 - good) * counts])
        hits = np.stack([weight[0] @ (votes == 1), weight[1] @ (votes == -1)], axis=1)
        cast = np.stack([weight[0] @ (votes != 0), weight[1] @ (votes != 0)], axis=1)
        updated = (hits + seen * start) / (cast + seen)
        moved = np.abs(updated - right).max()
        right, prior = updated, float((weight[0].sum() + 0.8 * seen) / (counts.sum() + seen))
        if moved < 1e-9:
            break
    return prior, right


def vote_weights(right: np.ndarray) -> np.ndarray:
    """What a good and a bad vote of each rule add to the log odds of a good document."""
    right = np.clip(right, 1e-6, 1 - 1e-6)
    return np.stack([np.log(right[:, 0] / (1 - right[:, 1])), np.log((1 - right[:, 0]) / right[:, 1])], axis=1)


def posterior(votes: np.ndarray, prior: float, right: np.ndarray) -> np.ndarray:
    """The probability that a document with these votes is good."""
    weights = vote_weights(right)
    odds = np.log(prior / (1 - prior)) + (votes == 1) @ weights[:, 0] + (votes == -1) @ weights[:, 1]
    return 1 / (1 + np.exp(-odds))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """The counts of each text with ``base_failed``, ``kept`` and ``quality``, the probability that it is
    good. ``kept`` is false where the basic test fails or the probability is under ``threshold``."""
    counted = text_counts(docs, id_col, text_col).checkpoint()
    votes = rule_votes()
    found = (counted.groupBy(*(v.alias(r) for r, v in votes.items())).count()
             .collect())  # at most 3 ** rules rows
    prior, weights = 0.5, np.zeros((len(votes), 2))
    if found:
        table = np.array([list(r) for r in found])
        prior, right = estimate_accuracies(table[:, :-1], table[:, -1].astype(float))
        weights = vote_weights(right)
    odds = F.lit(float(np.log(prior / (1 - prior))))
    for vote, (good, bad) in zip(votes.values(), weights.tolist()):
        odds = odds + F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (counted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
