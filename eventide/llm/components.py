"""Connected groups of a link table of any size, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import shared_root


def connected_groups(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``; one comparable type).

    ``root`` is the smallest node reachable. In each pass every group hooks onto
    its smallest neighbouring group and links within a group vanish, so the
    number of linked groups at least halves. Nulls and self-links are ignored;
    no links give no rows.
    """
    shared_root(links.sparkSession)
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    groups = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        hooks = ends.groupBy(F.col("col.a").alias("old")).agg(F.min("col.b").alias("new"))
        hooks = hooks.select("old", F.least("old", "new").alias("new")).checkpoint()
        renamed = (
            links.join(hooks.toDF("a", "new_a"), "a")
            .join(hooks.toDF("b", "new_b"), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        )
        groups = groups.join(hooks.withColumnRenamed("old", "root"), "root", "left")
        groups = groups.select("node", F.coalesce("new", "root").alias("root")).checkpoint()
        links = renamed.distinct().checkpoint()
    return groups
