"""The corpus operators applied to the stored tables, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    collocations,
    decontamination,
    extraction,
    hard_negatives,
    licenses,
    lines,
    mixing,
    quality,
    repeats,
    secrets,
    simhash,
    tokens,
)
from eventide.llm.text import read_table

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TRAINING_DOCUMENTS = 2000


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, with sources weighing 1, 2, 3 in turn."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def scanned_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name or quote, and where."""
    found = licenses.license_spans(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.concat_ws(",", "phrase_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def judged_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, and its text without boilerplate lines."""
    judged = quality.quality_rules(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return judged.select("doc.doc_id", *quality.MEASURES, "base_failed", "kept", "boilerplate_words", "text")


def counted_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    counts = tokens.total_tokens(tokens.prefix_tokens(F.col("text"), os.environ["TOKENIZER_DIR"], TOKENIZER))
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counts.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents, and which documents are contaminated."""
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; the models learn from words of 2,000 documents."""
    documents = read_table(spark, tables_dir, "documents")
    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    ratios = secrets.train(secrets.labelled_strings(documents.join(F.broadcast(chosen), "doc_id")))
    found = documents.select("doc_id", secrets.find_secrets(F.col("text"), ratios).alias("found"))
    return found.select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.sha2("found.known", 256).alias("base_sha256"), "found.spans"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    documents = read_table(spark, tables_dir, "documents")
    grouped = simhash.near_duplicate_groups(documents.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint")))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with only the first occurrence of lines that repeat, exactly or nearly."""
    cleaned = lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return cleaned.select("doc.doc_id", "text", "lines", "removed_lines")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extraction.extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among phrases that occur 100 times or more."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), support=100, longest=5, top=2000)


def mined_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; one label in seven is moved on by one, as label noise."""
    x = "cast(x as double)"
    rows = read_table(spark, tables_dir, "embeddings").where(
        f"forall(embedding, x -> x is not null and not isnan(x) and abs({x}) < double('inf'))"
    )
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = rows.select("vec_id", moved.alias("label"), F.expr(f"transform(embedding, x -> floor(256 * {x}))").alias("vector"))
    return hard_negatives.hard_negatives(whole, F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that stand elsewhere too."""
    cleaned = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=400, keep=["doc_id"])
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s[1] - s[0])")
    return cleaned.select(
        "doc.doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
