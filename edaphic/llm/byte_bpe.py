"""Byte-level BPE: encoding with a contiguous array of ranks, and decoding.

A text is cut into words whose tokens don't depend on their neighbours. Each distinct word is encoded
once per batch of new words: the parts of all short words stand in one matrix, with the merge rank of
every adjacent pair beside them. A pass finds each word's lowest rank, joins that pair by deleting the
boundary between its parts, and looks up only the two ranks next to it. Words of over ``SHORT`` bytes
are merged one at a time with a heap, which stays fast for words of any length.

Ids equal those of the ``tokenizers`` library for the same file, without added special tokens; the
strings of special tokens inside a text become their ids, which is that library's default.

Null texts count as empty and have no ids. Repeated rows are encoded like any other; columns other than
the id and the text are not read.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from edaphic.llm.batches import WordTable, list_column, list_counts, text_slices, totals

SHORT = 64
#: Text encoded and rows decoded at a time; encoder and decoder of a task hold their tables side by side.
SLICE_BYTES = 2_000_000
DECODED_ROWS = 500
NO_MERGE = np.int32(2**31 - 1)
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose letter, number or space class is the same in every Unicode version in use; words with
#: others are cut by the tokenizer library itself.
SETTLED = re.compile(r"[\x00-\u0557\u2000-\u206f\u20a0-\u20bf\u2100-\u214f\u3000-\u303f\u4e00-\u9fa5"
                     r"\uac00-\ud7a3]*")
#: Everything that some Unicode version calls white space.
SPACE = (r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}"
         r"\x{3000}")
#: White space in a row, before which a text is cut by ``SPACE_START``.
SPACE_RUN = f"[{SPACE}]{{2}}"
SPACE_START = f"([^{SPACE}])([\\t\\n\\r ])"
#: The same cut for texts that hold the character that marks cuts.
SPACE_START_POINT = re.compile(r"(?<=\S)(?=[\t\n\r ])")


def default_folder() -> str:
    """The folder named by TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def byte_symbols() -> list[str]:
    """The character that stands for each byte value in the vocabulary: printable bytes stand for
    themselves, the others for characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """Vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path}: special tokens that take neighbouring text are not supported")
        self.special = {t["content"]: t["id"] for t in added}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
            if self.special else "(?!)()")
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        vocab = spec["model"]["vocab"]
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(map(byte_of.__getitem__, token)) if token not in self.special else b""
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.byte_ids = np.array([vocab[s] for s in symbols], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], np.int64(2**62))
        self.ranks = np.append(self.order, NO_MERGE).astype(np.int32)
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.table = WordTable(self.encode_pretokens)

    # Cutting texts into words

    def pretokens(self, text: str) -> list[str]:
        """The units within which merges happen, special tokens standing alone."""
        found: list[str] = []
        for part in self.special_pattern.split(text) if self.special else [text]:
            if part in self.special or not part:
                found += [part] if part else []
            elif SETTLED.fullmatch(part):
                found += WORD_PATTERN.findall(part)
            else:
                found += [part[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(part)]
        return found

    def words(self, texts: pa.StringArray) -> pa.ListArray:
        """Each text cut where tokens of it or of any prefix never cross: before white space that follows
        other characters, and after single line ends. The words of a text put together are the text."""
        runs = pc.match_substring_regex(texts, SPACE_RUN)
        marks = pc.match_substring(texts, "\0")
        single = pc.replace_substring(pc.replace_substring(texts.filter(pc.invert(runs)), " ", "\0 "), "\n", "\0\n\0")
        in_runs = pc.replace_substring_regex(texts.filter(runs), SPACE_START, "\\1\0\\2")
        cut = pc.split_pattern(pa.concat_arrays([single, in_runs]), "\0")
        runs, marks = np.asarray(runs), np.flatnonzero(marks)
        if not runs.any() and not len(marks):
            return cut
        place = np.empty(len(runs), np.int64)
        place[np.concatenate([np.flatnonzero(~runs), np.flatnonzero(runs)])] = np.arange(len(runs))
        place[marks] = len(runs) + np.arange(len(marks))
        marked = [SPACE_START_POINT.split(t) for t in texts.take(pa.array(marks)).to_pylist()]
        return pa.concat_arrays([cut, pa.array(marked, pa.list_(pa.string()))]).take(pa.array(place))

    # Encoding

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_MERGE)

    def _merge_short(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of up to ``width`` bytes as a matrix filled up with -1, and their numbers."""
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(width)
        parts = self.byte_ids[raw].reshape(-1, width)
        parts = np.where(columns < lengths[:, None], parts, -1)
        out = np.full_like(parts, -1)
        rows = np.arange(len(words))
        ranks = np.full(parts.shape, NO_MERGE, np.int32)
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            live = best != NO_MERGE
            if not live.all():
                out[rows[~live]] = parts[~live]
                rows, parts, ranks, at, best = rows[live], parts[live], ranks[live], at[live], best[live]
                if not len(rows):
                    break
                every = np.arange(len(rows))
            parts[every, at] = self.merged[best]
            gone = columns[:-1] > at[:, None]
            parts[:, :-1] = np.where(gone, parts[:, 1:], parts[:, :-1])
            parts[:, -1] = -1
            gone = columns[:-1] >= at[:, None]
            ranks[:, :-1] = np.where(gone, ranks[:, 1:], ranks[:, :-1])
            here = parts[every, at]
            after = np.where(at + 1 < width, parts[every, np.minimum(at + 1, width - 1)], -1)
            ranks[every, at] = self._rank(here, after)
            before = np.maximum(at - 1, 0)
            ranks[every, before] = np.where(at > 0, self._rank(parts[every, before], here),
                                            ranks[every, before])
        return out, (out >= 0).sum(axis=1)

    def _merge_long(self, word: bytes) -> list[int]:
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        rank_of, size = self.rank_of, self.size
        heap = [(rank_of[k], i, k) for i in range(len(ids) - 1)
                if (k := ids[i] * size + ids[i + 1]) in rank_of]
        heapq.heapify(heap)
        while heap:
            rank, i, key = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or ids[i] * size + ids[j] != key:
                continue  # one of the two parts has been merged since
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (k := ids[a] * size + ids[b]) in rank_of:
                    heapq.heappush(heap, (rank_of[k], a, k))
        return [i for i in ids if i >= 0]

    def encode_pretokens(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pretokens one after another, and how many each has."""
        special = {i: self.special[p] for i, p in enumerate(pretokens) if p in self.special}
        return self.encode_bytes([p.encode() for p in pretokens], special)

    def encode_bytes(self, words: list[bytes], special: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of byte strings within which all merges are allowed; ``special`` has the ids of some
        positions that aren't merged."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        sizes[list(special)] = 0
        counts, found = np.zeros(len(words), np.int64), []
        for low, width in ((0, 8), (8, 16), (16, 32), (32, SHORT)):
            group = np.flatnonzero((sizes > low) & (sizes <= width))
            if len(group):
                ids, counts[group] = self._merge_short([words[i] for i in group], width)
                found.append((group, ids[ids >= 0]))
        single = {i: self._merge_long(words[i]) for i in np.flatnonzero(sizes > SHORT).tolist()}
        single |= {i: [token] for i, token in special.items()}
        for i, ids in single.items():
            counts[i] = len(ids)
            found.append((np.array([i]), np.array(ids, np.int32)))
        starts = np.cumsum(counts) - counts
        flat = np.zeros(int(counts.sum()), np.int32)
        for group, ids in found:
            n = counts[group]
            flat[np.repeat(starts[group] - (np.cumsum(n) - n), n) + np.arange(len(ids))] = ids
        return flat, counts

    def cut_words(self, words: list[str]) -> list[list[str]]:
        """The pretokens of each word."""
        together = "".join(words)
        if SETTLED.fullmatch(together) and not any(s in together for s in self.special):
            return list(map(WORD_PATTERN.findall, words))
        return list(map(self.pretokens, words))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_pretokens``, for words as ``words`` cuts them."""
        cut = self.cut_words(words)
        codes = self.table.codes_of(list(chain.from_iterable(cut)))
        ids, lengths = self.table.expand(codes)
        return ids, totals(lengths, np.fromiter(map(len, cut), np.int64, len(cut)))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The tokenizer file, read once per process."""
    return ByteBpe(path)


@lru_cache(maxsize=1)
def _word_table(path: str) -> WordTable:
    return WordTable(load_bpe(path).encode_words)


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per input row: the id column and ``ids`` array<int>."""

    def run(batches):
        bpe, table = load_bpe(tokenizer_path), _word_table(tokenizer_path)
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            words = bpe.words(texts)
            ids, lengths = table.expand(table.codes_of(words.flatten()))
            counts = totals(lengths, list_counts(words))
            yield pa.RecordBatch.from_arrays([part.column(0), list_column(ids, counts)], ["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded`` string, the text of ``ids_col``; null ids give an empty text."""

    rest = encoded.drop("decoded")
    at = rest.columns.index(ids_col)

    def run(batches):
        bpe = load_bpe(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                ids = np.asarray(part.column(at).flatten())
                ends = np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(part.column(at)), 0), np.int64))
                texts = [bpe.decode(ids[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("decoded", StringType())]))
