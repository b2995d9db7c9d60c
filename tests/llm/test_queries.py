"""The text operators over whole tables: what their digests, marks and joins add, empty tables, and the pipeline."""

import hashlib
import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from edaphic.llm import queries
from edaphic.session import run_folder

TABLES = ("documents", "labels", "embeddings", "benchmark")


def _library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def empty_tables(spark, sf_small):
    folder = run_folder(spark, "empty")
    for name in TABLES:
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_token_digests_equal_the_librarys(spark, sf_small, texts):
    library = _library("byte_bpe_50k.json")
    counts = {r.doc_id: r for r in queries.count_tokens(spark, sf_small).collect()}
    found = {r.doc_id: r for r in queries.encode_and_decode(spark, sf_small).collect()}
    assert counts.keys() == found.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (len(text.encode()), len(ids), len(ids) > 1024)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packed_pieces_have_the_checksum_of_their_tokens(spark, sf_small, texts):
    library, pieces = _library("word_bpe_49k.json"), queries.pack_documents(spark, sf_small).collect()
    ids = {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))
    for r in pieces:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))


def test_fingerprints_are_16_digits_and_classes_name_their_least_id(spark, sf_small, texts):
    found = {r.doc_id: r for r in queries.link_near_duplicates(spark, sf_small).collect()}
    assert found.keys() == texts.keys() and all(len(r.fingerprint) == 16 for r in found.values())
    for a in found.values():
        near = [b.component_id for b in found.values() if (int(a.fingerprint, 16) ^ int(b.fingerprint, 16)).bit_count() <= 2]
        assert set(near) == {a.component_id} and a.component_id <= a.doc_id


@pytest.mark.parametrize("query, parts, part", [(queries.identify_languages, 3, 1), (queries.score_toxicity, 3, 1),
                                                (queries.classify_quality, 5, 0)])
def test_documents_kept_from_training_are_marked(spark, sf_small, texts, query, parts, part):
    rows = query(spark, sf_small).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % parts == part for i in texts}
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("query", [
    queries.score_quality, queries.identify_languages, queries.score_fluency, queries.link_near_duplicates,
    queries.link_near_vectors, queries.count_tokens, queries.encode_and_decode, queries.score_toxicity,
    queries.pack_documents, queries.search_benchmark, queries.classify_quality, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0


def test_the_pipeline_packs_whole_documents_and_keeps_most(spark, sf_small, texts):
    rows = corpus_pipeline.run(spark, sf_small).collect()
    library, found = _library("word_bpe_49k.json"), {}
    for r in sorted(rows, key=lambda r: r.start):
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    assert len(texts) / 2 < len(found) <= len(texts)
    for i, packed in found.items():
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 2]
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
    classes = {r.doc_id: r.component_id for r in queries.link_near_duplicates(spark, sf_small).collect()}
    assert len({classes[i] for i in found}) == len(found)
