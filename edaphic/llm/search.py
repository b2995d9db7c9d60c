"""Ranked lexical search: the best documents for each item of a query table, with exact scores.

A document's score adds up, over the item's distinct terms, the term's weight times how much its
occurrences count in a document of that length. All arithmetic is in whole numbers, so scores are equal
wherever and in whatever order they are computed.

Documents are searched in slices. In each slice a term's posting list is cut into blocks of documents that
resemble each other: some documents of the list are pivots, and each of the others joins the pivot that its
vector points to most. A block's summary is the greatest value of each term among its documents, so no
document of the block can score more than the summary does. An item looks at its terms from the heaviest to
the lightest, leaves out each block whose summary stays below the score of its k-th best document so far,
and stops once its remaining terms can't reach that score together. Nothing else is left out, so the result
is that of scoring every document. The best documents found so far carry over to the next slice.

Items are searched in groups of bounded size, so what is sent to each task doesn't grow with their number.

Null texts, and those without a term, have no rows in the result, be they documents or items. Rows of the
items that are repeated count once; repeated documents each take their own rank. Equal scores are ranked by
ascending document id, a missing one last. Columns other than the ids and texts are not read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edaphic.llm.batches import list_counts, text_slices

BEST = 50
#: Documents in a block, on average, and numbers in the vectors by which they are compared.
BLOCK = 64
SKETCH = 16
#: Words of the items that are searched together.
GROUP_WORDS = 100_000
SLICE_BYTES = 6_000_000
#: Postings that are searched at once.
PART_POSTINGS = 1_000_000
#: ASCII letters in lower case, digits, and all bytes of other characters, stay; the rest separates terms.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32
                   for b in range(256)], np.uint8)
NO_ID = np.iinfo(np.int64).max


def term_lists(texts: pa.StringArray) -> pa.ListArray:
    """The terms of each text in order, among empty strings that stand for nothing."""
    if not len(texts):
        return pa.array([], pa.list_(pa.string()))
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    folded = FOLDED[np.frombuffer(data, np.uint8)[edges[0]:edges[-1]]] if data is not None else np.zeros(0, np.uint8)
    moved = pa.StringArray.from_buffers(len(texts), pa.py_buffer(edges - edges[0]), pa.py_buffer(folded))
    return pc.split_pattern(moved, " ")


@dataclass
class Postings:
    """The terms of a vocabulary in a slice of texts: (text, term, occurrences) in order, and all terms of each text."""

    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray
    n_terms: np.ndarray

    @staticmethod
    def joined(parts: list["Postings"]) -> "Postings":
        """The postings of consecutive slices, with texts numbered from the first slice on."""
        before = np.cumsum([0, *(len(p.n_terms) for p in parts)])
        return Postings(np.concatenate([p.doc + n for p, n in zip(parts, before)]),
                        *(np.concatenate([getattr(p, c) for p in parts]) for c in ("term", "times", "n_terms")))


def postings(texts: pa.StringArray, vocabulary: pa.StringArray) -> Postings:
    lists = term_lists(texts)
    coded = lists.flatten().dictionary_encode()
    codes = np.asarray(coded.indices)
    counts = list_counts(lists)
    doc = np.repeat(np.arange(len(texts)), counts)
    real = np.asarray(pc.not_equal(coded.dictionary, ""), dtype=bool)[codes] if len(codes) else np.zeros(0, bool)
    known = np.asarray(pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1), dtype=np.int64)
    term = known[codes] if len(codes) else np.zeros(0, np.int64)
    keys, times = np.unique((doc * len(vocabulary) + term)[term >= 0], return_counts=True)
    return Postings(keys // max(len(vocabulary), 1), keys % max(len(vocabulary), 1), times,
                    np.bincount(doc[real], minlength=len(texts)))


@dataclass
class Items:
    """Queries with their distinct terms, which are numbers in a vocabulary without the empty string."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: pa.StringArray

    @staticmethod
    def of(ids: list, texts: pa.StringArray) -> "Items":
        lists = term_lists(texts)
        words = pc.unique(lists.flatten())
        vocabulary = words.filter(pc.not_equal(words, ""))
        number = pc.index_in(lists.flatten(), vocabulary)
        ends = np.cumsum(list_counts(lists))
        parts = np.split(np.asarray(pc.fill_null(number, -1), dtype=np.int64), ends[:-1]) if len(ends) else []
        return Items(ids, [np.unique(p[p >= 0]) for p in parts], vocabulary)


@dataclass
class Collection:
    """What a score needs to know of all documents: those with a term, their terms, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    @staticmethod
    def of(documents: int, terms: int, holding: np.ndarray) -> "Collection":
        return Collection(documents, terms, np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64))

    def values(self, found: Postings) -> np.ndarray:
        """How much each posting counts, before its term's weight."""
        length = 50 + 50 * found.n_terms[found.doc] * self.documents // max(self.terms, 1)
        return 1_000_000_000 * found.times // (1000 * found.times + 20 * length)


class Slice:
    """The postings of some documents, with blocks and their summaries for the lists that are asked for."""

    def __init__(self, found: Postings, collection: Collection):
        self.size, self.weights = len(collection.weights), collection.weights
        self.value = collection.values(found)
        self.doc, self.term = found.doc, found.term
        self.keys = found.doc * self.size + found.term
        self.starts = np.searchsorted(found.doc, np.arange(len(found.n_terms) + 1))
        by_term = np.argsort(found.term, kind="stable")
        self.docs_by_term = found.doc[by_term]
        self.list_starts = np.searchsorted(found.term[by_term], np.arange(self.size + 1))
        self.greatest = np.zeros(self.size, np.int64)
        np.maximum.at(self.greatest, found.term, self.value)
        self.greatest *= self.weights
        self.sketches = self._sketches()

    def _sketches(self) -> np.ndarray:
        """Short vectors whose products are near those of the documents' own vectors of length 1."""
        signs = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (self.size, SKETCH))
        weighted = (self.value * self.weights[self.term]).astype(np.float32)
        flat = np.empty((len(self.starts) - 1, SKETCH), np.float32)
        for i in range(SKETCH):
            flat[:, i] = np.bincount(self.doc, weighted * signs[self.term, i], minlength=len(flat))
        return flat / np.maximum(np.linalg.norm(flat, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents that hold the term, ordered by block; where each block starts; and the summaries,
        a row for each block with a column for each term of the vocabulary."""
        docs = self.docs_by_term[self.list_starts[term]:self.list_starts[term + 1]]
        pivots = docs[::BLOCK]
        nearest = (self.sketches[docs] @ self.sketches[pivots].T).argmax(axis=1) if len(pivots) > 1 else np.zeros(len(docs), int)
        order = np.argsort(nearest, kind="stable")
        docs, nearest = docs[order], nearest[order]
        _, edges = np.unique(nearest, return_index=True)
        block = np.repeat(np.arange(len(edges)), np.diff([*edges, len(docs)]))
        lengths = self.starts[docs + 1] - self.starts[docs]
        at = np.repeat(self.starts[docs] - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
        summary = np.zeros((len(edges), self.size), np.int64)
        np.maximum.at(summary.reshape(-1), np.repeat(block, lengths) * self.size + self.term[at], self.value[at])
        return docs, np.append(edges, len(docs)), summary

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The exact scores of documents for an item with these terms."""
        asked = docs[:, None] * self.size + terms
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        return np.where(self.keys[at] == asked, self.value[at], 0) @ self.weights[terms]


class Searcher:
    """The best documents so far for each item, improved slice by slice."""

    def __init__(self, items: Items, collection: Collection, best: int = BEST):
        self.items, self.collection, self.best = items, collection, best
        self.found = [np.zeros((2, 0), np.int64) for _ in items.ids]  # scores, document ids
        self.least = np.ones(len(items.ids), np.int64)  # a document needs at least this score
        holders = [(t, i) for i, terms in enumerate(items.terms) for t in terms.tolist()]
        self.askers: dict[int, list[int]] = {}
        for term, item in holders:
            self.askers.setdefault(term, []).append(item)
        self.scored = 0  # how many documents were scored, over all items
        self.waiting: list[tuple[Postings, np.ndarray]] = []

    def add(self, texts: pa.StringArray, ids: np.ndarray) -> None:
        self.waiting.append((postings(texts, self.items.vocabulary), ids))
        if sum(len(found.doc) + len(ids) for found, ids in self.waiting) >= PART_POSTINGS:
            self.search_waiting()

    def search_waiting(self) -> None:
        """Searches the documents added since the last call."""
        if self.waiting:
            found, ids = zip(*self.waiting)
            self.waiting = []
            self._search(Postings.joined(found), np.concatenate(ids))

    def _search(self, found: Postings, ids: np.ndarray) -> None:
        if not len(found.doc):
            return
        part = Slice(found, self.collection)
        # What an item's terms can still add up to once the heavier ones are done.
        left = np.array([part.greatest[t].sum() for t in self.items.terms], np.int64)
        seen: list[np.ndarray] = [np.zeros(0, np.int64)] * len(left)
        for term in np.argsort(-part.greatest, kind="stable").tolist():
            if not part.greatest[term]:
                break
            asking = [i for i in self.askers.get(term, ()) if left[i] >= self.least[i]]
            if asking:
                docs, edges, summary = part.blocks(term)
                for item in asking:
                    terms = self.items.terms[item]
                    reach = summary[:, terms] @ part.weights[terms] >= self.least[item]
                    chosen = docs[np.repeat(reach, np.diff(edges))]
                    chosen = np.sort(chosen[~np.isin(chosen, seen[item], assume_unique=True)])
                    if len(chosen):
                        self._improve(item, part.scores(chosen, terms), ids[chosen])
                        seen[item] = np.concatenate([seen[item], chosen])
            for item in self.askers.get(term, ()):
                left[item] -= part.greatest[term]

    def _improve(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        self.scored += len(scores)
        enough = scores >= self.least[item]
        merged = np.concatenate([self.found[item], np.stack([scores[enough], ids[enough]])], axis=1)
        merged = merged[:, np.lexsort((merged[1], -merged[0]))[:self.best]]
        self.found[item] = merged
        if merged.shape[1] == self.best:
            self.least[item] = max(1, merged[0, -1])

    def result(self) -> pa.RecordBatch:
        self.search_waiting()
        counts = [f.shape[1] for f in self.found]
        flat = np.concatenate([np.zeros((2, 0), np.int64), *self.found], axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(counts)), counts)), pa.array(flat[1], mask=flat[1] == NO_ID), pa.array(flat[0])],
            ["item", "doc_id", "score"])


def collection_counts(source: DataFrame, vocabulary: pa.StringArray) -> Collection:
    """One pass over all documents (column ``text``) for the numbers that scores need."""
    sent = source.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        words = sent.value
        holding, documents, terms = np.zeros(len(words), np.int64), 0, 0
        for _, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            found = postings(texts, words)
            holding += np.bincount(found.term, minlength=len(words))
            documents, terms = documents + int((found.n_terms > 0).sum()), terms + int(found.n_terms.sum())
        numbers = np.concatenate([holding, [documents, terms]])
        at = np.flatnonzero(numbers)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(numbers[at])], ["at", "n"])

    # One row for each term of the vocabulary at most.
    sums = source.select("text").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect()
    numbers = np.zeros(len(vocabulary) + 2, np.int64)
    for row in sums:
        numbers[row["at"]] = row["n"]
    return Collection.of(int(numbers[-2]), int(numbers[-1]), numbers[:-2])


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The item column, ``rank`` int from 1, ``doc_id`` long and ``score`` long of each item's ``best``
    highest-scoring documents with a score above 0. Document ids are whole numbers."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = (items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
             .filter("text is not null").distinct())
    words = asked.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    groups = -(-words // GROUP_WORDS)
    kind = asked.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for group in range(groups):
        rows = asked.filter(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).toArrow()
        result = result.unionByName(_search(source, rows, best, kind))
    return result.withColumnRenamed("item_id", item_col)


def _search(source: DataFrame, rows: pa.Table, best: int, kind: str) -> DataFrame:
    spark = source.sparkSession
    items = Items.of(rows["item_id"].to_pylist(), rows["text"].combine_chunks().cast(pa.string()))
    sent = spark.sparkContext.broadcast((items, collection_counts(source, items.vocabulary)))

    def run(batches):
        searcher = Searcher(*sent.value, best)
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            searcher.add(texts, np.asarray(pc.fill_null(part.column(0), NO_ID)))
        yield searcher.result()

    found = source.mapInArrow(run, "item bigint, doc_id bigint, score bigint").withColumn("_part", F.spark_partition_id() % 64)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Ranked among some of the tasks first, so that an item's rows of all tasks don't meet at once.
    for keys in (["item", "_part"], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= best)
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item bigint, item_id {kind}")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
