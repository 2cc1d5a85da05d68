"""Predict query duration from the number of rows processed, to identify slow runs.

The model predicts ln(1 + duration) with a least-squares regression on the log of rows read and
written. Each query pattern (normalized query hash) adds its mean residual as an offset, shrunk
toward zero if the pattern has few runs. Unseen patterns use the regression alone.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import join_unique
from logweir.plans.sizing import materialize_if_large
from logweir.reports.log_rows import is_finished

# Shrinkage strength: the number of zero-residual pseudo-observations added to each query pattern.
PRIOR_RUNS = 5

_QUERY_HASH_COLUMN = "normalized_query_hash"


def _log_of_sum(*metric_columns: str) -> Column:
    return F.log1p(
        sum(
            F.greatest(F.col(name).cast("double"), F.lit(0.0))
            for name in metric_columns
        )
    )


def get_finished_runs(log: DataFrame) -> DataFrame:
    """Return deduplicated finished runs with the `work` feature and `actual_log_ms` label."""
    runs = log.filter(is_finished()).select(
        "query_id",
        "host",
        "event_time_microseconds",
        "event_date",
        _QUERY_HASH_COLUMN,
        _log_of_sum("read_rows", "written_rows").alias("work"),
        _log_of_sum("query_duration_ms").alias("actual_log_ms"),
    )
    return runs.distinct()


@dataclass(frozen=True)
class DurationModel:
    """Linear model with one `offset` per query pattern. The offsets table may be of any size."""

    intercept: float
    slope: float
    offsets: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame) -> "DurationModel":
        """Fit on `get_finished_runs` output in two aggregations. With no runs, predictions are 0."""
        label = F.col("actual_log_ms")
        work = F.col("work")
        slope_expr = F.when(F.min(work) < F.max(work), F.regr_slope(label, work))
        stats = runs.agg(*map(F.zeroifnull, (slope_expr, F.avg(work), F.avg(label))))
        slope, mean_work, mean_label = stats.first()
        intercept = mean_label - slope * mean_work
        offset = F.sum(label - intercept - slope * work) / (F.count("*") + PRIOR_RUNS)
        offsets = runs.groupBy(_QUERY_HASH_COLUMN).agg(offset.alias("offset"))
        return cls(intercept, slope, materialize_if_large(offsets, "shape-offsets"))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add `predicted_log_ms` to each run. The label column is not used."""
        linear_prediction = self.intercept + self.slope * F.col("work")
        prediction = F.greatest(linear_prediction + F.zeroifnull("offset"), F.lit(0.0))
        with_offsets = join_unique(runs, self.offsets, _QUERY_HASH_COLUMN, "left")
        return with_offsets.select(*runs.columns, prediction.alias("predicted_log_ms"))


def expected_durations(log: DataFrame, from_day: date) -> DataFrame:
    """Train on runs before `from_day` and return actual and predicted log durations for the rest."""
    runs = get_finished_runs(log)
    is_training = F.col("event_date") < F.lit(from_day)
    predictions = DurationModel.fit(runs.filter(is_training)).predict(
        runs.filter(~is_training)
    )
    return predictions.select(
        "query_id",
        "host",
        "event_time_microseconds",
        "actual_log_ms",
        "predicted_log_ms",
    )
