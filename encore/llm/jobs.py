"""Corpus jobs over whole tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents.parquet``, ``labels.parquet``, ``pages.parquet``
and ``embeddings.parquet``.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.line_rules import line_frequency_rules
from encore.llm.main_text import extract_main_text, fit_main_text
from encore.llm.mixing import mix_sources, repeating_weights
from encore.llm.passage_dedup import repeated_passages
from encore.llm.quality_classifier import fit_quality, score_quality
from encore.llm.repeated_bytes import without_repeated_bytes
from encore.llm.sequence_packing import pack_sequences, token_pieces
from encore.llm.shards import pack_shards
from encore.llm.simhash import simhash_groups
from encore.llm.token_counts import token_counts
from encore.llm.vector_codes import encode_vectors, fit_codebooks
from encore.llm.vector_search import nearest_vectors
from encore.llm.whitening import fit_whitening, identity_error, whiten
from encore.session import job_folder, reliable_checkpoint

#: Source weights in code point order, repeating, and the mix's size as a share of all words.
MIX_WEIGHTS, MIX_SHARE = [3, 1, 2], 1.5
SEQUENCE_TOKENS, LONG_DOCUMENT_TOKENS, SHARDS = 2048, 4096, 40


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the line-frequency verdict of every document."""
    return line_frequency_rules(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that an earlier document holds too."""
    return repeated_passages(_read(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores from a model that learns from two thirds of the labelled ids."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(docs, _read(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_main_text(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, with equal texts together."""
    return pack_shards(_read(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups of documents within two bits of each other."""
    return simhash_groups(_read(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(_read(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The place of every piece of ``docs``; its tokens are ``start`` to ``start + length`` of its document's."""
    pieces = token_pieces(docs, vocabulary or _tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def pack_training_sequences(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with their token ids (little-endian unsigned 32-bit) and their places."""
    pieces = reliable_checkpoint(
        token_pieces(docs, vocabulary or _tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS)
        .withColumn("_piece", F.monotonically_increasing_id()))
    # Places are planned on narrow rows; repeated documents need a key of their own.
    places = pack_sequences(pieces.select("_piece", "length"), SEQUENCE_TOKENS)
    return pieces.join(places.drop("length"), "_piece").drop("_piece")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all words takes."""
    docs = _read(spark, data_dir, "documents")
    return mix_sources(docs, repeating_weights(docs, MIX_WEIGHTS), MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Token counts of every document.

    Later runs on ``data_dir`` reuse the counts, which are kept in ``cache_dir`` or
    else below ``spark.checkpoint.dir``.
    """
    cache_dir = cache_dir or job_folder(spark, "token-counts", data_dir)
    return (token_counts(_read(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"), cache_dir)
            .withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that earlier ones hold, as a digest."""
    return without_repeated_bytes(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as eight codebook indexes, with the errors and a digest of the codebooks."""
    vectors = _read(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return encode_vectors(vectors, codebooks).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every vector."""
    vectors = _read(spark, data_dir, "embeddings")
    model = fit_whitening(vectors)
    return whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", "explained", F.lit(identity_error(vectors, model)).alias("identity_error"))
