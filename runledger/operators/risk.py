"""Failure risk of runs, learned from job history and start time.

Features for a run use only what was known before it started: its job's
failure counts on earlier UTC days (all history and the last seven days,
smoothed towards the fleet rate), its start hour and weekday, and its
capacity settings. History features come from a (job, day) aggregate scanned
with a per-job window over days, so no job's runs meet in one task.

The model is a logistic regression (Spark ML), trained on runs started
before ``split`` and used to score the runs started from it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.format import utc_date, utc_hour, utc_weekday
from runledger.functions.time import ts_lit
from runledger.operators.metrics import is_failure

DEFAULT_SPLIT = "2024-03-03 00:00:00"
PRIOR_WEIGHT = 5.0


@dataclass
class RiskModel:
    model: PipelineModel
    scores: DataFrame
    """One row per scored run: job_run_id, failure_probability."""


def history_features(runs: DataFrame) -> DataFrame:
    """Runs with a non-NULL start, their label and leakage-free features."""
    base = runs.where(F.col("started_on").isNotNull()).select(
        "job_run_id",
        "job_name",
        "started_on",
        "max_capacity",
        "allocated_capacity",
        is_failure().cast("double").alias("label"),
        utc_date(F.col("started_on")).alias("day"),
    )
    per_day = base.groupBy("job_name", "day").agg(
        F.count("*").alias("n"), F.sum("label").alias("f")
    )
    by_day = Window.partitionBy("job_name").orderBy(F.unix_date("day"))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    last_week = by_day.rangeBetween(-7, -1)
    history = per_day.select(
        "job_name",
        "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("prior_runs"),
        F.coalesce(F.sum("f").over(before), F.lit(0.0)).alias("prior_failures"),
        F.coalesce(F.sum("n").over(last_week), F.lit(0)).alias("week_runs"),
        F.coalesce(F.sum("f").over(last_week), F.lit(0.0)).alias("week_failures"),
    )
    # Fleet-wide failure rate on earlier days, the prior each job is pulled to.
    fleet_day = base.groupBy("day").agg(F.count("*").alias("n"), F.sum("label").alias("f"))
    fleet_before = Window.orderBy(F.unix_date("day")).rowsBetween(Window.unboundedPreceding, -1)
    fleet = fleet_day.select(
        "day",
        ((F.coalesce(F.sum("f").over(fleet_before), F.lit(0.0)) + 1.0)
         / (F.coalesce(F.sum("n").over(fleet_before), F.lit(0)) + 10.0)).alias("fleet_rate"),
    )
    feats = base.join(history, ["job_name", "day"]).join(fleet, "day")
    prior = F.col("fleet_rate")
    smoothed_all = (F.col("prior_failures") + PRIOR_WEIGHT * prior) / (F.col("prior_runs") + PRIOR_WEIGHT)
    smoothed_week = (F.col("week_failures") + PRIOR_WEIGHT * prior) / (F.col("week_runs") + PRIOR_WEIGHT)
    return feats.select(
        "job_run_id",
        "started_on",
        "label",
        _logit(smoothed_all).alias("job_logit"),
        _logit(smoothed_week).alias("week_logit"),
        F.log1p(F.col("prior_runs").cast("double")).alias("log_history"),
        F.sin(2 * math.pi * utc_hour(F.col("started_on")) / 24).alias("hour_sin"),
        F.cos(2 * math.pi * utc_hour(F.col("started_on")) / 24).alias("hour_cos"),
        (utc_weekday(F.col("started_on")) - 1).cast("double").alias("weekday"),
        F.log1p(F.coalesce(F.col("max_capacity").cast("double"), F.lit(0.0))).alias("log_capacity"),
        F.log1p(F.greatest(F.coalesce(F.col("allocated_capacity").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_allocated"
        ),
    )


def _logit(p):
    clipped = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(clipped / (1 - clipped))


def pipeline() -> Pipeline:
    encoder = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["job_logit", "week_logit", "log_history", "hour_sin", "hour_cos", "weekday_vec", "log_capacity", "log_allocated"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[encoder, assembler, model])


def failure_risk_model(runs: DataFrame, split=DEFAULT_SPLIT) -> RiskModel:
    """Train on runs started before ``split``; score the runs started from it."""
    feats = history_features(runs)
    train = feats.where(F.col("started_on") < ts_lit(split))
    test = feats.where(F.col("started_on") >= ts_lit(split))
    fitted = pipeline().fit(train)
    scored = fitted.transform(test).select("job_run_id", _prob1().alias("failure_probability"))
    return RiskModel(model=fitted, scores=scored)


def _prob1():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))[1]


def save(result: RiskModel, model_path: str, scores_path: str) -> DataFrame:
    """Save the fitted pipeline and write the scores; returns the scores as written."""
    result.model.write().overwrite().save(model_path)
    result.scores.write.mode("overwrite").parquet(scores_path)
    return result.scores.sparkSession.read.parquet(scores_path)
