"""Runnable jobs over a folder of tables, each with the settings of a production run.

Every job reads the whole table ``documents``. Most return digests of what the
operator makes, so that results can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm import (
    chunked_bpe,
    exact_dedup,
    fill_middle,
    language_model,
    near_dedup,
    packing,
    quality,
    secret_scan,
    source_divergence,
    token_count,
    token_files,
    toxicity,
)
from stagewise.llm.vocabulary import default_path
from stagewise.session import new_scratch_dir
from stagewise.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: Labels of every fifth document are kept back to measure the toxicity model.
FOLDS = 5

#: Every seventh document is kept back to measure the language model.
LANGUAGE_FOLDS, HELD_OUT_FOLD = 7, 2


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles."""
    return near_dedup.find_near_copies(read_table(spark, sf_dir, "documents"), shingle_words=2)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), default_path(WORD_VOCABULARY))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of the corpus and read every document back, with a checksum of its ids."""
    path = new_scratch_dir(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(docs, path, default_path(WORD_VOCABULARY))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they stand as ``kind:start:end``."""

    def number(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans):
        one = F.transform(
            spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return F.array_join(one, ",")

    shapes = F.filter("spans", lambda span: span["kind"] != "literal")
    return secret_scan.scan(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        F.sha2(written(shapes), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_count.count_tokens(
        read_table(spark, sf_dir, "documents"), default_path(PIECE_VOCABULARY)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of every fifth."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that are equal but for white space, and which of each group stays."""
    return exact_dedup.find_copies(read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, its boilerplate lines and the verdict of the quality rules."""
    judged = quality.judge(read_table(spark, sf_dir, "documents"))
    return judged.withColumn("boilerplate_lines", F.array_join("boilerplate_lines", ","))


def encoded_and_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests of ids and text."""
    path = default_path(BYTE_VOCABULARY)
    encoded = chunked_bpe.encode(read_table(spark, sf_dir, "documents"), path)
    return chunked_bpe.decode(encoded, path).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each apart."""
    return source_divergence.audit(read_table(spark, sf_dir, "documents"))


def fill_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move the middle lines of every document to its end and back again, with digests of both texts."""
    cut = fill_middle.transform(read_table(spark, sf_dir, "documents"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(fill_middle.restore(F.col("output"), F.col("form")), "UTF-8"), 256).alias("restored_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, by a model that has not seen every seventh."""
    docs = read_table(spark, sf_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    held_out = F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))
    model = language_model.fit(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
