"""Complaint files loaded from their text lines.

A line with too many or too few fields has shifted or lost values, which a
table reader would cut or pad silently. Here such lines are never loaded: they
are set aside with their file's name, or fail the load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas, settings
from strata.functions.numbers import PLAIN_INTEGER
from strata.plans.storage import store

SEPARATOR = ";"  # follows every field, also the last
LOADED, SET_ASIDE = ("raw", "complaint_lines"), ("quarantine", "complaint_lines")


def load_lines(lines: DataFrame, on_malformed: str = "set aside") -> DataFrame:
    """Load the well-formed lines and report what became of each file.

    ``lines`` has ``source_file`` and ``line``. Well-formed lines replace the
    table ``raw.complaint_lines`` of the fourteen data columns, empty fields as
    null; the others replace ``quarantine.complaint_lines`` with their full
    text. With ``on_malformed="fail"`` the first malformed line stops the load
    before any table is touched.

    Returns one row per file: its lines, those loaded, those with too few and
    too many fields, and the sum of the loaded complaint totals.
    """
    if on_malformed not in ("set aside", "fail"):
        raise ValueError(f"on_malformed must be 'set aside' or 'fail', not {on_malformed!r}")
    width = len(schemas.COMPLAINT_COLUMNS)
    fields = F.split("line", SEPARATOR, -1)
    surplus = F.size(fields) - 1 - width
    if on_malformed == "fail":
        message = F.concat(F.lit("malformed line in "), "source_file", F.lit(": "), "line")
        surplus = F.when(surplus == 0, surplus).otherwise(F.raise_error(message).cast("int"))
    # The texts are read and taken apart once for all three results.
    parsed = lines.select("source_file", "line", surplus.alias("surplus"), fields.alias("fields"))
    well_formed = F.col("surplus") == 0
    parsed, _ = settings.materialize(
        parsed.select("source_file", "surplus", F.when(~well_formed, F.col("line")).alias("line"), F.when(well_formed, F.col("fields")).alias("fields")),
        f"complaint-lines-{uuid.uuid4().hex[:12]}",
    )
    columns = [F.nullif(F.col("fields")[i], F.lit("")).alias(c) for i, c in enumerate(schemas.COMPLAINT_COLUMNS)]
    store(parsed.where(well_formed).select(columns), *LOADED)
    store(parsed.where(~well_formed).select("source_file", "line"), *SET_ASIDE)
    total = F.col("fields")[schemas.COMPLAINT_COLUMNS.index(schemas.C_TOTAL)]
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(well_formed).alias("loaded"),
        F.count_if(F.col("surplus") < 0).alias("too_few"),
        F.count_if(F.col("surplus") > 0).alias("too_many"),
        F.sum(F.when(total.rlike(PLAIN_INTEGER), total.try_cast("long"))).alias("total_reclamacoes"),
    )
