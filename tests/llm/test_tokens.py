"""Token operators against the tokenizer library, on whole texts and on every prefix."""

import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from edaphic.llm import byte_bpe, packing, token_counts

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made up to mix scripts, white space, contractions and special tokens.
PARTS = ["a", "é", " ", "  ", "\n", "'s", "'re", "1", "23", "!", "$$", "<|endoftext|>", "<|endof", "　", "中", "\x1c",
         "\xa0", "\t", "😀", "́", "the", "ing", "\x00", "\U000323b5", "Word", "DON'T"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(300)]
    return [None, "", " ", "a" * 3000, "ab" * 900 + " x", "!" * 300, *mixed, mixed[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(3)


def test_ids_and_decoded_text_equal_the_librarys(docs, texts):
    library = Tokenizer.from_file(BYTE_FILE)
    found = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, BYTE_FILE), BYTE_FILE).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == expected
        assert found[i].decoded == library.decode(expected, skip_special_tokens=False) == (text or "")


def test_every_prefix_count_equals_the_librarys(docs, texts):
    library = Tokenizer.from_file(BYTE_FILE)
    found = {r.doc_id: r for r in token_counts.prefix_token_counts(docs, BYTE_FILE).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        assert found[i].n_bytes == len(text.encode()) and len(found[i].prefix_tokens) == len(text) + 1
        ends = range(len(text) + 1) if len(text) < 200 else range(0, len(text) + 1, 211)
        encoded = library.encode_batch([text[:n] for n in ends], add_special_tokens=False)
        assert [found[i].prefix_tokens[n] for n in ends] == [len(e.ids) for e in encoded]


def test_budget_questions(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id int, text string")
    row = token_counts.prefix_token_counts(docs, BYTE_FILE).select(
        token_counts.token_count("prefix_tokens").alias("n"),
        token_counts.longest_prefix_within("prefix_tokens", 2).alias("cut"),
        token_counts.tokens_between("prefix_tokens", 3, 13).alias("part")).first()
    assert (row.n, row.cut, row.part) == (4, 7, 2)


def test_packed_pieces_hold_every_id_once_without_gaps(docs, texts):
    library = Tokenizer.from_file(WORD_FILE)
    pieces = packing.token_pieces(docs, WORD_FILE, capacity=64).checkpoint()
    packed = packing.pack_tokens(pieces, capacity=64)
    assert packing.pack(pieces.drop("ids").withColumn("offset", F.lit("own")), capacity=64).exceptAll(packed.drop("ids")).isEmpty()
    rows = packed.collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        found = sorted(by_doc[i], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in found) == struct.pack(f"<{len(expected)}I", *expected)
        assert [r.start for r in found] == [64 * k for k in range(len(found))]
    for group in by_sequence.values():
        at = 0
        for r in sorted(group, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total / 64 + 3
    made = {r.sequence_id: r for r in packing.sequences(packed, 64).collect()}
    assert all(len(r.ids) == 256 or r.n_tokens & (r.n_tokens - 1) == 0 and len(r.ids) == 4 * r.n_tokens for r in made.values())


def test_the_pipelines_result_holds_the_tokens(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id int, text string")
    row = corpus_pipeline.packed_sequences(spark, docs, "").first()
    expected = [*Tokenizer.from_file(WORD_FILE).encode("one two three four", add_special_tokens=False).ids, 2]
    assert bytes(row.ids) == struct.pack(f"<{len(expected)}I", *expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(none, BYTE_FILE).count() == token_counts.prefix_token_counts(none, BYTE_FILE).count() == 0
    assert packing.pack(packing.token_pieces(none, WORD_FILE).checkpoint()).count() == 0
