"""From raw documents to a training mix: each stage is stored, and the next one reads what it kept.

    corpus_pipeline.run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, lines, mixing, quality, simhash
from eventide.llm.text import read_table, small_batches, stored


def _with_new_text(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of ``doc`` with the new ``text``; ``n_chars`` follows it."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out short, repetitive and boilerplate documents, and boilerplate lines of the others."""
    small_batches(spark)
    judged = quality.quality_rules(docs, keep=[c for c in docs.columns if c != "text"])
    return _with_new_text(judged.where("kept"), docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one occurrence of lines that repeat across documents."""
    small_batches(spark)
    cleaned = lines.drop_repeated_lines(docs, keep=[c for c in docs.columns if c != "text"])
    return _with_new_text(cleaned, docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_batches(spark)
    return simhash.one_per_group(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that quote the benchmark."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return decontamination.contamination(docs, benchmark).where(~decontamination.is_contaminated()).select("doc.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    ``copy`` counts from 1 and replaces a column of that name.
    """
    mixed = mixing.mix_sources(docs).where("copies > 0")
    repeated = mixed.select("doc", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
    return repeated.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() != "copy"], "copy")


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("mix", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made of the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
