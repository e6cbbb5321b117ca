"""Arrival-delay risk: a logistic regression on facts known before departure.

Features: carrier, origin and destination airports (one-hot), scheduled
departure hour and weekday (one-hot), whether the month is in the peak
travel season (the same peak months the commercial model uses), and
distance with a missing-value flag. The month itself enters only through the
season flag, so months outside the training window still get their seasonal
effect. Training and scoring are Spark ML stages, distributed like any other
job; the fitted pipeline is saved with its training window and feature list.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.operators.fares import DEFAULT_MODEL

CATEGORIES = ["carrier_code", "origin_airport", "destination_airport"]
NUMBERS = ["peak_season", "distance_k", "distance_missing"]
# What the model sees of a flight; hour and dow are the departure hour and the weekday.
FEATURES = [*CATEGORIES, "hour", "dow", *NUMBERS]


@dataclass(frozen=True)
class RiskWindow:
    train_start: dt.date = dt.date(2024, 1, 1)
    train_end: dt.date = dt.date(2024, 10, 31)
    score_start: dt.date = dt.date(2024, 11, 1)
    score_end: dt.date = dt.date(2024, 12, 31)
    seed: int = 42
    reg_param: float = 0.001
    max_iter: int = 100


def eligible_flights(flights: DataFrame) -> DataFrame:
    """Flown flights (not cancelled or diverted) with a known arrival delay."""
    return flights.filter(~F.col("cancelled") & ~F.col("diverted") & F.col("arrival_delay").isNotNull())


def _prepared(df: DataFrame) -> DataFrame:
    peak = F.col("flight_month").isin(*DEFAULT_MODEL.peak_months)
    return df.select(
        "flight_id",
        "flight_date",
        F.coalesce(F.col("carrier_code"), F.lit("?")).alias("carrier_code"),
        F.coalesce(F.col("origin_airport"), F.lit("?")).alias("origin_airport"),
        F.coalesce(F.col("destination_airport"), F.lit("?")).alias("destination_airport"),
        # One-hot inputs must be non-negative indices: unknown or impossible
        # hours and weekdays get their own slot.
        F.when(F.col("departure_hour").between(0, 24), F.col("departure_hour")).otherwise(F.lit(25)).cast("double").alias("hour"),
        F.when(F.col("day_of_week_number").between(0, 6), F.col("day_of_week_number")).otherwise(F.lit(7)).cast("double").alias("dow"),
        F.coalesce(peak, F.lit(False)).cast("double").alias("peak_season"),
        (F.coalesce(F.col("distance").cast("double"), F.lit(0.0)) / F.lit(1000.0)).alias("distance_k"),
        F.col("distance").isNull().cast("double").alias("distance_missing"),
        F.col("is_arrival_delayed_15").cast("double").alias("label"),
    )


def _pipeline(window: RiskWindow) -> Pipeline:
    cats = CATEGORIES
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in cats] + ["hour", "dow"],
        outputCols=[f"{c}_oh" for c in cats] + ["hour_oh", "dow_oh"],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in cats] + ["hour_oh", "dow_oh", *NUMBERS],
        outputCol="features",
    )
    lr = LogisticRegression(maxIter=window.max_iter, regParam=window.reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def _in_years(flights: DataFrame, start, end) -> DataFrame:
    """Only the years of a window, which lets Spark skip the other years' folders."""
    return flights.where(F.col("flight_year").between(F.year(F.lit(start).cast("date")), F.year(F.lit(end).cast("date"))))


def train_delay_model(flights: DataFrame, window: RiskWindow = RiskWindow()) -> PipelineModel:
    rows = _prepared(eligible_flights(_in_years(flights, window.train_start, window.train_end))).filter(
        (F.col("flight_date") >= F.lit(window.train_start)) & (F.col("flight_date") <= F.lit(window.train_end))
    )
    return _pipeline(window).fit(rows)


def score_delay_risk(model: PipelineModel, flights: DataFrame, window: RiskWindow = RiskWindow()) -> DataFrame:
    rows = _prepared(eligible_flights(_in_years(flights, window.score_start, window.score_end))).filter(
        (F.col("flight_date") >= F.lit(window.score_start)) & (F.col("flight_date") <= F.lit(window.score_end))
    )
    return model.transform(rows).select(
        "flight_id", vector_to_array("probability")[1].cast("double").alias("delay_probability")
    )


def save_delay_model(spark, model: PipelineModel, path: str, window: RiskWindow = RiskWindow()) -> None:
    """Save the fitted pipeline and, beside it, its training window and features."""
    model.write().overwrite().save(f"{path}/pipeline")
    meta = {**{k: str(v) for k, v in asdict(window).items()}, "features": FEATURES, "label": "is_arrival_delayed_15"}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata"
    )


def delay_risk_model(flights: DataFrame, model_path: str, window: RiskWindow = RiskWindow()) -> DataFrame:
    """Train on the training window, save the model, and score the scoring window."""
    model = train_delay_model(flights, window)
    save_delay_model(flights.sparkSession, model, model_path, window)
    return score_delay_risk(PipelineModel.load(f"{model_path}/pipeline"), flights, window)
