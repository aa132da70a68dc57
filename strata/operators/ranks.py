"""Ranks within groups of any size.

A window over a group would sort all its rows in one task. Here the values are
dealt to tasks by range, so a large group spans many; each task ranks its own
range, and only one row per task and group is added up over tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import settings


def ranks(df: DataFrame, group: str, value: str, descending: bool = False) -> DataFrame:
    """The rank and the number of peers of every value: columns ``group``,
    ``value``, ``rank`` and ``peers``.

    Ranks start at 1 for the least value (the greatest if ``descending``); equal
    values share a rank and leave a gap after it. Null values have no rank and
    are no peers; null groups form one group.
    """
    place = -F.col(value) if descending else F.col(value)
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    dealt = counts.repartitionByRange("group", "place").withColumn("task", F.spark_partition_id())
    dealt, _ = settings.materialize(dealt, f"ranks-{uuid.uuid4().hex[:12]}")
    until = lambda w: w.rowsBetween(Window.unboundedPreceding, 0)
    inside = dealt.withColumn("until", F.sum("n").over(until(Window.partitionBy("task", "group").orderBy("place"))))
    sums = dealt.groupBy("group", "task").agg(F.sum("n").alias("all"))
    by_group = Window.partitionBy("group")
    sums = sums.select(
        F.col("group").alias("g"), F.col("task").alias("t"),
        (F.sum("all").over(until(by_group.orderBy("task"))) - F.col("all")).alias("before"), F.sum("all").over(by_group).alias("peers"),
    )
    ranked = inside.join(sums, F.col("group").eqNullSafe(F.col("g")) & (F.col("task") == F.col("t")))
    value_again = -F.col("place") if descending else F.col("place")
    return ranked.select("group", value_again.alias("value"), (F.col("before") + F.col("until") - F.col("n") + 1).alias("rank"), "peers")
