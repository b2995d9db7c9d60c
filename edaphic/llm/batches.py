"""Arrow batches cut to a bounded amount of text, and a word table shared by the tokenizing operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Parts of each batch holding about ``slice_bytes`` of text (one longer text stands alone), with
    the texts, of which a null one is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        part = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64)) // slice_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start), texts.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # the process waits for other work now


def list_counts(lists: pa.ListArray) -> np.ndarray:
    """The number of values in each list."""
    return np.asarray(pc.list_value_length(lists), dtype=np.int64)


class WordTable:
    """Remembers what an expensive function returns for each distinct word.

    ``compute`` takes a list of words and returns (values, lengths): the values of all words one after
    another, and how many belong to each word. A table that would pass ``limit`` words forgets those that
    only one call asked for, so its memory is bounded however many distinct words a corpus has.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.codes: dict[str, int] = {}
        self.values = np.zeros(0, np.int32)
        self.starts, self.lengths, self.calls = (np.zeros(0, np.int64) for _ in range(3))

    def codes_of(self, words: list[str] | pa.StringArray) -> np.ndarray:
        """The code of each word, new words being computed first. Codes hold until the next call."""
        if isinstance(words, pa.Array):
            coded = words.dictionary_encode()
            return self.codes_of(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        codes = self._known(words)
        missing = {words[i] for i in np.flatnonzero(codes < 0).tolist()}
        if missing:
            if len(self.codes) + len(missing) > self.limit:
                self._forget()
                codes = self._known(words)
                missing = {words[i] for i in np.flatnonzero(codes < 0).tolist()}
            self._add(list(missing))
            new = np.flatnonzero(codes < 0)
            codes[new] = np.fromiter((self.codes[words[i]] for i in new.tolist()), np.int64, len(new))
        self.calls[np.unique(codes)] += 1
        return codes

    def _known(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))

    def _forget(self) -> None:
        often = np.argsort(-self.calls, kind="stable")[:self.limit // 2]
        often = np.sort(often[self.calls[often] > 1])
        words = list(self.codes)
        self.codes = {words[i]: n for n, i in enumerate(often.tolist())}
        self.values, self.lengths = self.expand(often)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.calls = np.ones(len(often), np.int64)

    def _add(self, words: list[str]) -> None:
        values, lengths = self.compute(words)
        lengths = np.asarray(lengths, np.int64)
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, np.asarray(values, np.int32)])
        self.calls = np.concatenate([self.calls, np.zeros(len(words), np.int64)])

    def expand(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the coded words one after another, and the number of values of each."""
        lengths = self.lengths[codes]
        shift = self.starts[codes] - (np.cumsum(lengths) - lengths)
        at = np.repeat(shift, lengths)
        at += np.arange(len(at))
        return self.values[at], lengths


def totals(values: np.ndarray, counts: list[int] | np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``; group i has ``counts[i]`` of them."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - np.asarray(counts)]


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column from consecutive groups of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
