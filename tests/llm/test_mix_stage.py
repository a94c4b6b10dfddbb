"""The pipeline's mix keeps working on a table that already has a column ``copy``."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_a_column_named_copy_is_replaced(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("a").alias("source"), F.lit("x").alias("Copy"))
    mixed = corpus_pipeline.mixed_documents(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "copy"] and mixed.agg(F.min("copy")).first()[0] == 1


def test_texts_are_not_sent_to_other_tasks(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("a").alias("source"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "100KB")  # less than a number for each document takes
    try:
        mixed = corpus_pipeline.mixed_documents(spark, docs, "")
        assert "hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()
        assert mixed.count() == 40_000
    finally:
        spark.conf.set(threshold, usual)
