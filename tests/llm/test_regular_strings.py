"""Long strings with a plain pattern are no secrets. All strings here are made up for the test."""

import hashlib
import os
from base64 import b64encode

from pyspark.sql import functions as F

from eventide.llm import secrets

REGULAR = ["-" * 20, "_" * 33, "=" * 60, "+" + "-" * 18 + "+" + "-" * 9 + "+", "12345678901234567890", "00000000000000000000042"]
REGULAR += ["2024-01-15-2024-02-20", "2023-11-30_2023-12-31", "/usr/share/doc/packages/readme", "report-2024-03-01-final-version"]


def test_rules_numbers_dates_and_paths_are_ordinary(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    ratios = secrets.train(secrets.labelled_strings(documents.select("text")))
    random = [b64encode(hashlib.sha256(str(i).encode()).digest()).decode() for i in range(50)]
    strings = spark.createDataFrame([(s,) for s in REGULAR + random], "text string")
    found = {r.text for r in strings.where(secrets.find_secrets(F.col("text"), ratios)["spans"] != "").collect()}
    assert not found & set(REGULAR) and len(found & set(random)) >= 48
