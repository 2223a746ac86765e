"""Corpus jobs ``(spark, tables_dir)`` with production parameters.

Each job applies one operator to the whole of its table.  ``documents`` has
``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` marks some documents'
``quality`` as 0 or 1; ``pages`` has ``page_id``, ``url`` and ``html``;
``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm import bpe, html_text, jaccard_join, language_id, quality_rules, quality_score, source_mix, substring_dedup, token_counts, whitening
from matchmart.llm.tables import stored
from matchmart.llm.text_stats import text_stats
from matchmart.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
# Tokens that fit into one training sequence.
CONTEXT = 2048


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3 ... for the sources in order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return source_mix.mix(docs, rotating_weights(docs), "mix").select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "source",
        "mix.copies",
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules and their verdict on every document."""
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(docs.select("doc_id", "lang", "source", text_stats("text").alias("stats")), "document-stats")
    failed = quality_rules.base_failed(F.col("stats")).alias("base_failed")
    counts = [f"stats.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality_rules.judge(measured, "stats", "kept").select("doc_id", *counts, failed, "kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document by 4-word shingles at a similarity of 0.85."""
    docs = read_table(spark, tables_dir, "documents")
    return jaccard_join.near_duplicates(docs, words=4, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of 20 words that also start earlier."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, "left", window=20).select(
        "doc_id", "left.n_words", "left.n_removed", F.sha2("left.text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.extract(F.col("html")).alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars")
    )


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spec = spark.sparkContext.broadcast(bpe.read_spec(spark, f"{folder}/{TOKENIZER}"))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), spec).alias("found")).select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    numbers = docs.select("doc_id", text_stats("text").alias("stats")).select(
        "doc_id", held_out.alias("held_out"), quality_score.statistics(F.col("stats")).alias("numbers")
    )
    measured = stored(numbers, "document-statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality_score.fit(measured.where("not held_out").join(labels, "doc_id"), "numbers", "quality")
    scored = measured.select("doc_id", "held_out", quality_score.score(F.col("numbers"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it outgrows one sequence."""
    spec = bpe.read_spec(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER}")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, token_counts.count_tokens(docs, "text", spec).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """Every embedding along the directions in which embeddings differ most."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whitening.grid("embedding").alias("steps"))
    vectors = stored(vectors.where("steps is not null"), "embedding-steps")
    model, distinct = whitening.fit(vectors.select("steps"), components)
    error = F.lit(whitening.identity_error(distinct, model)).cast("double")
    shares = F.array(*[F.lit(float(share)) for share in model.explained])
    found = vectors.select("vec_id", whitening.whiten(F.col("steps"), model).alias("found"))
    rows = found.select("vec_id", whitening.deviation(F.col("found"), model).alias("deviation"), F.posexplode("found.whitened"))
    return rows.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(shares, F.col("pos")).alias("explained"),
        error.alias("identity_error"),
    )
