"""Forecasts of each institution's complaint total for the latest quarter.

One linear model is learned over all institutions at once: most have too few
quarters for a model of their own. It predicts the logarithm of a quarter's
total from the levels before it. Its normal equations are sums over past
quarters, so Spark adds them up wherever the rows lie and only a few numbers
reach the driver, whatever the number of institutions.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas, settings
from strata.functions.numbers import quarter_number

# What a quarter's total is predicted from, all from earlier quarters.
FEATURES = ("one", "previous_level", "mean_level", "recent_level", "season_level")
RECENT = 4  # quarters in the recent level
RIDGE = 1e-3  # draws the weights towards a forecast of the mean level, which few rows then give
EXACT = "decimal(38,12)"  # sums of decimals do not depend on the order of the rows


def _periods(totals: DataFrame) -> DataFrame:
    """Totals with a sortable period; rows without year, quarter or total go."""
    period = F.struct(F.col(schemas.C_YEAR).try_cast("int").alias("year"), quarter_number(schemas.C_QUARTER).alias("quarter"), schemas.C_YEAR, schemas.C_QUARTER)
    known = F.col(schemas.C_YEAR).isNotNull() & F.col(schemas.C_QUARTER).isNotNull() & F.col("total").isNotNull()
    return totals.where(known).select("CNPJ", "total", period.alias("period"))


def with_history(totals: DataFrame) -> DataFrame:
    """Each institution quarter with the features that its earlier ones give,
    null for its first.

    Windows run over one row per institution and quarter, of which an
    institution has few.
    """
    by_period = Window.partitionBy("CNPJ").orderBy("period")
    earlier = by_period.rowsBetween(Window.unboundedPreceding, -1)
    rows = totals.withColumn("level", F.log1p("total")).withColumns(
        {
            "previous": F.lag("total").over(by_period),
            "previous_level": F.lag("level").over(by_period),
            "mean_level": F.avg("level").over(earlier),
            "recent_level": F.avg("level").over(by_period.rowsBetween(-RECENT, -1)),
            "season": F.avg("level").over(Window.partitionBy("CNPJ", "period.quarter").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    return rows.select(
        "CNPJ", "period", "total", "previous", "level",
        F.lit(1.0).alias("one"), "previous_level", "mean_level", "recent_level", F.coalesce("season", "mean_level").alias("season_level"),
    )


def learn(examples: DataFrame) -> np.ndarray:
    """Weights of the features that predict the level best, by least squares.

    Without examples the forecast is the mean level.
    """
    exact = lambda a, b: F.sum((F.col(a) * F.col(b)).cast(EXACT)).cast("double")
    sums = examples.agg(*[exact(a, b).alias(f"{a}*{b}") for i, a in enumerate(FEATURES) for b in (*FEATURES[i:], "level")], F.count(F.lit(1)).alias("n")).first()
    prior = np.array([float(f == "mean_level") for f in FEATURES])
    if not sums["n"]:
        return prior
    moments = np.array([[sums[f"{min(a, b, key=FEATURES.index)}*{max(a, b, key=FEATURES.index)}"] for b in FEATURES] for a in FEATURES])
    target = np.array([sums[f"{a}*level"] for a in FEATURES])
    penalty = RIDGE * sums["n"] * np.eye(len(FEATURES))
    return np.linalg.solve(moments + penalty, target + penalty @ prior)


def _predict(weights: np.ndarray) -> Column:
    level = sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights)), F.lit(0.0))
    return F.round(F.greatest(F.expm1(level), F.lit(0.0)), 6)


def forecast_latest(totals: DataFrame) -> DataFrame:
    """Actual, previous and forecast total of the latest quarter, for each
    institution that has a total there and in an earlier quarter.

    ``totals`` has ``CNPJ``, ``Ano``, ``Trimestre`` and ``total``. Neither the
    model nor its features see the latest quarter's figures. No forecast is
    negative or null.
    """
    rows, _ = settings.materialize(with_history(_periods(totals)), f"forecast-{uuid.uuid4().hex[:12]}")
    latest = rows.agg(F.max("period").alias("period")).first()["period"]
    rows = rows.where(F.col("previous").isNotNull())
    if latest is None:
        target = past = rows.limit(0)
    else:
        is_latest = F.col("period") == F.struct(*[F.lit(v).alias(k) for k, v in latest.asDict().items()])
        target, past = rows.where(is_latest), rows.where(~is_latest)
    return target.select(
        "CNPJ",
        F.col(f"period.{schemas.C_YEAR}").alias(schemas.C_YEAR),
        F.col(f"period.{schemas.C_QUARTER}").alias(schemas.C_QUARTER),
        F.col("total").alias("actual"),
        "previous",
        _predict(learn(past)).alias("forecast"),
    )
