"""Row counts at marked points of a plan, taken while a job runs.

Counting the inputs and results of every join with queries of their own would
read everything again for each. ``DataFrame.observe`` counts the rows as they
pass. If tasks had to be repeated, for instance because an executor was lost,
rows may have passed twice; the points are then counted separately.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

JOB_GROUP = "spark.jobGroup.id"


def rows() -> Column:
    return F.count(F.lit(1))


class RowCounts:
    """Marks points of plans, then runs a job over them and returns the counts."""

    def __init__(self):
        self.points: list[tuple[Observation, DataFrame, dict[str, Column]]] = []
        self.recounted = False

    def mark(self, df: DataFrame, **counts: Column) -> DataFrame:
        """``df``, whose ``counts`` (aggregates by name) are to be taken."""
        point = Observation()
        self.points.append((point, df, counts))
        return df.observe(point, *[c.alias(name) for name, c in counts.items()])

    def run(self, spark: SparkSession, job: Callable[[], object]) -> dict[str, int]:
        """Run ``job``, which must execute a plan with all marked points once."""
        context, group = spark.sparkContext, f"row-counts-{uuid.uuid4().hex}"
        before = context.getLocalProperty(JOB_GROUP)
        context.setLocalProperty(JOB_GROUP, group)
        try:
            job()
        finally:
            context.setLocalProperty(JOB_GROUP, before)
        self.recounted = repeated_tasks(spark, group)
        found = {}
        for point, df, counts in self.points:
            found |= self._observed(point) or df.agg(*[c.alias(name) for name, c in counts.items()]).first().asDict()
        return found

    def _observed(self, point: Observation) -> dict[str, int] | None:
        """What was observed, unless rows may have passed twice or Spark left
        the point out of the plan, as it does beside an empty table."""
        if self.recounted:
            return None
        try:
            return point.get
        except Py4JJavaError:
            return None


def repeated_tasks(spark: SparkSession, group: str) -> bool:
    """Whether any task or stage of a job group failed or ran again."""
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
    stages = [tracker.getStageInfo(s) for job in jobs if job for s in job.stageIds]
    return any(s.numFailedTasks or s.currentAttemptId for s in stages if s)
