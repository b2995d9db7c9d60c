"""The text operators applied to whole tables, each a function of (spark, base_dir).

``base_dir`` holds the input tables as <name>.parquet. Classifiers learn from a part of the documents, chosen
by a checksum of the id, so that the others can show how well they work; ``held_out`` marks those.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edaphic.llm import (byte_bpe, fluency, language, packing, quality, search, simhash, token_counts, toxicity,
                         trusted_quality, vectors)
from edaphic.session import checkpoint_root

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(byte_bpe.default_folder(), name)


def held_out(doc_id: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """Whether a document is kept from training: one of ``parts`` is."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, quality probability and verdict for each document."""
    scored = quality.score_quality(_table(spark, base_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return scored.select(*first, *[c for c in scored.columns if c not in first])


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit_languages(docs.filter(~held_out()))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document with its cosine, learned from the documents that aren't held out."""
    docs = _table(spark, base_dir, "documents")
    found = language.identify_language(docs, language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def link_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than TOKEN_LIMIT tokens."""
    counted = token_counts.prefix_token_counts(_table(spark, base_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))
    n_tokens = token_counts.token_count("prefix_tokens")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = tokenizer_file(BYTE_TOKENIZER)
    encoded = byte_bpe.decode(byte_bpe.encode(_table(spark, base_dir, "documents"), path), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    taught = docs.filter(~held_out())
    return toxicity.fit_toxicity(taught, labels.filter(~held_out()), language.fit_languages(taught))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, base_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(_table(spark, base_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(summed.checkpoint())


def packed(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes in the training sequences, with its token ids."""
    return packing.pack_tokens(packing.token_pieces(docs, tokenizer_file(WORD_TOKENIZER)))


def link_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each embedding its near duplicates' number and the least id that they reach."""
    return vectors.near_vectors(_table(spark, base_dir, "embeddings"))


def score_fluency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's score under a language model of all other documents."""
    return fluency.score_fluency(_table(spark, base_dir, "documents"))


def search_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each benchmark item the documents that resemble it most, best first."""
    return search.best_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def classify_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of each document, learned from those labelled as good and from unlabelled ones."""
    docs, aside = _table(spark, base_dir, "documents"), held_out(parts=5, part=0)
    good = _table(spark, base_dir, "labels").filter("quality = 1").filter(~aside)
    scored = trusted_quality.score_quality(docs, trusted_quality.fit_quality(docs.filter(~aside), good))
    return scored.select("doc_id", aside.alias("held_out"), "score", "predicted")
