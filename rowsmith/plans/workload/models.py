"""Workload models for predicting latency and clustering queries by cost."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import timestamp_literal
from rowsmith.operators.clustering import k_means
from rowsmith.operators.joins import join_aggregate
from rowsmith.plans.workload.events import runs

WORK_COLUMNS = ("logical_reads", "row_count")
COST_FEATURES = {
    "log_duration": "duration_us",
    "log_reads": "logical_reads",
    "log_rows": "row_count",
}

# Shrinks per-query effects toward zero. An effect reaches half weight at this many runs.
PRIOR_RUNS = 5
# Ridge penalty that keeps the system solvable when features are constant or collinear.
RIDGE = 1e-9
# Natural log of the largest duration that fits in a bigint.
MAX_LOG_DURATION = 43.6


def get_measured_runs(trace: DataFrame) -> DataFrame:
    """Return runs whose duration, logical reads and row count are non-null and non-negative."""
    measured = trace.where("duration_us >= 0 AND logical_reads >= 0 AND row_count >= 0")
    return runs(measured, *WORK_COLUMNS)


@dataclass(frozen=True)
class LatencyModel:
    """Linear regression of log duration on log reads and log row count, plus a per-query effect."""

    intercept: float
    slopes: tuple[float, ...]
    query_effects: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> LatencyModel | None:
        """Fit the model to measured runs by least squares. Return None if there are no runs."""
        terms = [F.log1p(name) for name in (*WORK_COLUMNS, "duration_us")]
        count, means, covariances = training.agg(
            F.count("*"),
            F.array(*map(F.avg, terms)),
            F.array(
                *(F.array(*(F.covar_pop(x, y) for y in terms)) for x in terms[:-1])
            ),
        ).first()
        if not count:
            return None
        moments = np.array(covariances)
        slopes = np.linalg.solve(
            moments[:, :-1] + RIDGE * np.eye(len(moments)), moments[:, -1]
        )
        intercept = float(means[-1] - slopes @ means[:-1])
        slopes = tuple(slopes.tolist())
        residual = terms[-1] - _linear_predictor(intercept, slopes)
        effect = F.sum(residual) / (F.count("*") + PRIOR_RUNS)
        return cls(
            intercept,
            slopes,
            training.groupBy("query_hash").agg(effect.alias("effect")),
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add `predicted_us` from `query_hash` and `WORK_COLUMNS`, ignoring actual durations."""
        log_duration = _linear_predictor(self.intercept, self.slopes) + F.zeroifnull(
            "effect"
        )
        predicted = F.expm1(
            F.least(F.greatest(log_duration, F.lit(0.0)), F.lit(MAX_LOG_DURATION))
        )
        with_effects = join_aggregate(calls, self.query_effects, ["query_hash"], "left")
        return with_effects.select(*calls.columns, predicted.alias("predicted_us"))


def _linear_predictor(intercept: float, slopes: tuple[float, ...]) -> Column:
    return intercept + sum(
        F.log1p(name) * slope for name, slope in zip(WORK_COLUMNS, slopes)
    )


def predict_later_runs(trace: DataFrame, train_until: datetime) -> DataFrame:
    """Train on measured runs before `train_until` and predict durations for the remaining ones."""
    is_training = F.col("ts") < timestamp_literal(train_until)
    model = LatencyModel.fit(get_measured_runs(trace.where(is_training)))
    holdout = get_measured_runs(trace.where(~is_training))
    if model is None:
        return holdout.limit(0).select(
            "event_id", "duration_us", F.lit(0.0).alias("predicted_us")
        )
    return model.predict(holdout).select("event_id", "duration_us", "predicted_us")


def cluster_queries_by_cost(trace: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster queries with k-means on their log-scaled mean duration, reads and row count."""
    features = [
        F.log1p(F.avg(source)).alias(name) for name, source in COST_FEATURES.items()
    ]
    profiles = get_measured_runs(trace).groupBy("query_hash").agg(*features)
    return k_means(profiles, list(COST_FEATURES), "query_hash", n_clusters)
