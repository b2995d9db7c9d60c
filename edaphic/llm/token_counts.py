"""Token counts of every prefix of a text.

``prefix_token_counts`` gives an array whose element i (from 0) is the number of tokens of the first i
characters. With it, cutting a text to a token budget or asking how many tokens a passage costs is an
array lookup; nothing is encoded again.

The counts come from dynamic programming over a word's prefixes. The tokens of a prefix end in one
token, and what stands before that token is itself a prefix whose tokens are known, so its count is that
prefix's plus one. The last token is the one vocabulary entry ending there that can follow the token
before it: no merge may join pieces of the two across their boundary. Each distinct word is solved once
for all texts.

Counts equal those of the ``tokenizers`` library for the same file without added special tokens. A null
text is empty: its array is [0]. Columns other than the id and the text are not read.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edaphic.llm.batches import WordTable, list_column, list_counts, text_slices, totals
from edaphic.llm.byte_bpe import ByteBpe, load_bpe

#: Pairs of tokens whose fit is remembered; a full table is emptied.
PAIRS_KEPT = 1_000_000


class PrefixCounter:
    """Token counts at each character of a word."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.id_of = {b: i for i, b in enumerate(bpe.bytes_of) if b and i not in bpe.special.values()}
        self.longest = max(map(len, self.id_of))
        made = dict(zip(bpe.merged.tolist(), range(len(bpe.merged))))
        self.made_by = [made.get(i, -1) for i in range(bpe.size)]
        self.left, self.right = bpe.left.tolist(), bpe.right.tolist()
        self.follows: dict[int, bool] = {}
        self.edges: dict[tuple[int, bool], list[tuple[int, int]]] = {}
        self.table = WordTable(self.solve)
        _, parts = bpe.encode_bytes(list(self.id_of), {})
        #: Tokens whose own bytes are encoded as that one token.
        self.whole = {i for i, n in zip(self.id_of.values(), parts.tolist()) if n == 1}

    def _edge(self, token: int, last: bool) -> list[tuple[int, int]]:
        """The pieces at one end of a token, each with the rank of the merge that ends its life."""
        if (token, last) not in self.edges:
            found, piece, end = [], token, 2**31
            while True:
                found.append((piece, end))
                end = self.made_by[piece]
                if end < 0:
                    break
                piece = self.right[end] if last else self.left[end]
            self.edges[token, last] = found
        return self.edges[token, last]

    def can_follow(self, first: int, second: int) -> bool:
        """Whether the two tokens stay apart when their bytes stand side by side: no merge may join a
        piece that ends the first with one that begins the second while both exist."""
        rank_of, size = self.bpe.rank_of, self.bpe.size
        starts = self._edge(second, False)
        for a, a_end in self._edge(first, True):
            for b, b_end in starts:
                rank = rank_of.get(a * size + b)
                if rank is not None and rank < a_end and rank <= b_end:
                    return False
        return True

    def solve(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts after each character of texts within which all merges are allowed, one text after
        another, and their lengths. In sorted order a text begins like the one before it, whose prefixes
        needn't be solved again."""
        words = [p.encode() for p in pretokens]
        id_of, whole, follows, size, longest = self.id_of, self.whole, self.follows, self.bpe.size, self.longest
        counts: list[list[int]] = [[]] * len(words)
        before, last, count = b"", [-1], [0]
        for i in sorted(range(len(words)), key=words.__getitem__):
            word = words[i]
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            last, count, before = last[:shared + 1], count[:shared + 1], word
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = id_of.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        key = last[start] * size + token
                        fits = follows.get(key)
                        if fits is None:
                            if len(follows) >= PAIRS_KEPT:
                                follows.clear()
                            fits = follows[key] = self.can_follow(last[start], token)
                    else:
                        fits = token in whole
                    if fits:
                        last.append(token)
                        count.append(count[start] + 1)
                        break
            if len(word) == len(pretokens[i]):
                counts[i] = count[1:]
            else:
                counts[i] = [count[e] for e in accumulate(len(c.encode()) for c in pretokens[i])]
        return (np.fromiter(chain.from_iterable(counts), np.int32),
                np.fromiter(map(len, counts), np.int64, len(counts)))

    def pretoken_counts(self, text: str) -> list[int]:
        return self.solve([text])[0].tolist()

    def text_counts(self, pretokens: list[str]) -> list[int]:
        """Counts after each character of consecutive pretokens.

        A prefix can be cut otherwise than the whole text in three cases, each counted as the prefix is
        cut: within a special token, within a contraction, and where a run of white space ends."""
        found: list[int] = []
        bases = [0]
        for i, p in enumerate(pretokens):
            base = bases[-1]
            if p in self.bpe.special:
                led = "".join(pretokens[max(0, i - 2):i])
                counts = [bases[max(0, i - 2)] - base + self._whole_count(led + p[:n]) for n in range(1, len(p))]
                counts.append(1)
            elif len(p) > 2 and p[0] == "'":
                counts = [self._whole_count(p[:n]) for n in range(1, len(p) + 1)]
            else:
                counts = self.pretoken_counts(p)
            own = counts[-1]
            if i and p[0].isspace() and pretokens[i - 1].isspace():
                counts[0] = bases[-2] - base + self.pretoken_counts(pretokens[i - 1] + p[0])[-1]
            found += [base + c for c in counts] if base else counts
            bases.append(base + own)
        return found

    def _whole_count(self, text: str) -> int:
        return len(self.bpe.encode_words([text])[0])

    def word_counts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``solve``, for words as the encoder cuts them, some of which hold several pretokens."""
        cut = self.bpe.cut_words(words)
        special = self.bpe.special
        odd = {i: self.text_counts(cut[i]) for i, w in enumerate(words)
               if "'" in w or ("<" in w and not special.keys().isdisjoint(cut[i]))
               or any(a.isspace() and b[0].isspace() for a, b in pairwise(cut[i]))}
        per_word = np.array([0 if i in odd else len(c) for i, c in enumerate(cut)], np.int64)
        values, lengths = self.table.expand(self.table.codes_of(
            [p for i, c in enumerate(cut) if i not in odd for p in c] if odd else list(chain.from_iterable(cut))))
        values += np.repeat(tokens_before(values, lengths, per_word), lengths)
        sizes = totals(lengths, per_word)
        if odd:
            parts = np.split(values, np.cumsum(sizes)[:-1])
            for i, counts in odd.items():
                parts[i], sizes[i] = np.array(counts, np.int32), len(counts)
            values = np.concatenate(parts)
        return values, sizes


def tokens_before(values: np.ndarray, lengths: np.ndarray, per_group: np.ndarray) -> np.ndarray:
    """For each of consecutive words with their prefix counts, the tokens of the words before it in its
    group."""
    tokens = np.where(lengths > 0, np.append(values, 0)[np.cumsum(lengths) - 1], 0)
    before = np.cumsum(tokens) - tokens
    first = np.append(before, 0)[np.cumsum(per_group) - per_group]
    return (before - np.repeat(first, per_group)).astype(np.int32)


@lru_cache(maxsize=1)
def _counter(path: str) -> tuple[PrefixCounter, WordTable]:
    counter = PrefixCounter(load_bpe(path))
    return counter, WordTable(counter.word_counts, limit=300_000)


def prefix_counts(texts: pa.StringArray, counter: PrefixCounter, table: WordTable) -> pa.ListArray:
    """For each text its counts, led by the 0 of the empty prefix."""
    words = counter.bpe.words(texts)
    per_text = list_counts(words)
    values, lengths = table.expand(table.codes_of(words.flatten()))
    values += np.repeat(tokens_before(values, lengths, per_text), lengths)
    sizes = totals(lengths, per_text)
    counts = np.zeros(int(sizes.sum()) + len(sizes), np.int32)
    inside = np.ones(len(counts), bool)
    inside[np.cumsum(sizes + 1) - sizes - 1] = False
    counts[inside] = values
    return list_column(counts, sizes + 1)


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, ``n_bytes`` long (UTF-8) and ``prefix_tokens`` array<int>."""

    def run(batches):
        counter, table = _counter(tokenizer_path)
        for part, texts in text_slices(batches):
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), n_bytes, prefix_counts(texts, counter, table)],
                                             ["id", "n_bytes", "prefix_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_bytes bigint, prefix_tokens array<int>").withColumnRenamed(
        "id", id_col)


def token_count(prefix_tokens: Column | str) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def tokens_between(prefix_tokens: Column | str, start: int | Column, end: int | Column) -> Column:
    """Tokens that the characters from ``start`` up to ``end`` add to what stands before them."""
    return F.get(prefix_tokens, end) - F.get(prefix_tokens, start)


def longest_prefix_within(prefix_tokens: Column | str, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)
