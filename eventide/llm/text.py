"""Word splitting, word hashing and Arrow UDFs over whole texts, as UTF-8 bytes.

All separators used here are ASCII, so texts are split as bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from eventide.session import fresh_dir

# Lower-cases A-Z and turns every other ASCII byte but a-z and 0-9 into a space.
_ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

# Texts can be long, so few of them travel to Python at a time.
TEXTS_PER_BATCH = 500


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of all non-ASCII characters."""
    return text.translate(_ALPHANUMERIC).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for every run of ``size`` consecutive word hashes."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
        out ^= out >> np.uint64(29)
    return out


def per_text(prepare: Callable[[], Callable[[bytes], object]], returns: str | DataType) -> Callable[..., Column]:
    """An Arrow UDF from a text (null: empty) to what ``prepare()(text)`` returns.

    ``prepare`` runs once per task, so models and caches are built in the worker.
    """
    kind = _parse_datatype_string(returns) if isinstance(returns, str) else returns
    arrow = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = prepare()
        for texts in batches:
            yield pa.array([one(t.as_py() or b"") for t in texts.cast(pa.binary())], arrow)

    return F.arrow_udf(apply, kind)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; long texts then go to Python in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    It cuts lineage, survives lost executors, and gives the planner the real
    size, so that it broadcasts small tables and shuffles large ones.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

