"""Publishing of the bank delivery table, with a row count after every join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.counting import RowCounts
from strata.plans.delivery import DELIVERY_CTES, deliver_banks
from strata.plans.sql_common import with_ctes
from strata.plans.storage import store

PUBLISHED = ("delivery", "delivery_bancos")
STEPS = (
    "banks", "employers", "complaints", "after_employers", "with_ratings", "institutions", "groups",
    "after_complaints", "with_complaints", "with_both", "published",
)


def publish_delivery(banks: DataFrame, employers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Replace the published table by the delivery rows and return the rows of
    every step, in order.

    Joins that lose or multiply banks show as a difference between ``banks``,
    ``after_employers``, ``after_complaints`` and ``published``. All but the
    last, which is counted on the stored table, are counted during the write.
    """
    spark, counts = banks.sparkSession, RowCounts()
    delivered = deliver_banks(banks, employers, complaints, mark=counts.mark)
    found = counts.run(spark, lambda: store(delivered, *PUBLISHED))
    found["published"] = spark.table("`{}`.`{}`".format(*PUBLISHED)).count()
    return spark.createDataFrame([(i, step, found[step]) for i, step in enumerate(STEPS, 1)], "step_no int, step string, row_count long")


_COUNTED = {
    "banks": "trusted_banks",
    "employers": "trusted_employers",
    "complaints": "trusted_complaints",
    "after_employers": "delivery_banks",
    "with_ratings": "delivery_banks WHERE Geral IS NOT NULL",
    "institutions": "complaints_by_institution",
    "groups": "complaints_by_group",
    "after_complaints": "delivery_banks",
    "with_complaints": "delivery_banks WHERE total_reclamacoes IS NOT NULL",
    "with_both": "delivery_banks WHERE total_reclamacoes IS NOT NULL AND Geral IS NOT NULL",
    "published": "delivery_banks",
}
PUBLISH_DELIVERY_SQL = with_ctes(
    "\nUNION ALL ".join(f"SELECT {i} AS step_no, '{step}' AS step, count(*) AS row_count FROM {_COUNTED[step]}" for i, step in enumerate(STEPS, 1)),
    **DELIVERY_CTES,
)
