"""Statistics on the timed phases of past runs. The log contains duplicates, so each ``metric_id`` is counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.operators.relational import percentage, union_all

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Inverse of the relative rank error: quantile ranks are accurate to within 0.1% of the group size.
_QUANTILE_ACCURACY = 1000

_TOTAL_COLUMNS = ("total_operations", "successful_operations", "total_duration")


def summarize(metrics: DataFrame) -> DataFrame:
    """Return counts, durations and success rate per operation, plus a row with scope ``all`` even for empty input."""
    phases = metrics.select(
        "metric_id", "operation_name", "duration_s", "succeeded"
    ).distinct()
    per_operation = phases.groupBy("operation_name").agg(*_total_aggregates())
    overall = per_operation.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS)
    )
    totals = union_all(
        per_operation.withColumn("scope", F.lit("operation")),
        overall.withColumns({"scope": F.lit("all"), "operation_name": F.lit("")}),
    )
    return totals.select("scope", "operation_name", *_summary_columns())


def summarize_daily(metrics: DataFrame) -> DataFrame:
    """Return the ``summarize`` statistics per UTC day and operation. Supports streaming."""
    daily_window = F.window("start_time", "1 day")
    totals = (
        metrics.dropDuplicates(["metric_id"])
        .groupBy(daily_window, "operation_name")
        .agg(*_total_aggregates())
    )
    return totals.select(
        F.col("window.start").alias("window_start"),
        "operation_name",
        F.col("window.end").alias("window_end"),
        *_summary_columns(),
    )


def compute_duration_quantiles(metrics: DataFrame) -> DataFrame:
    """Return approximate duration quantiles, with the exact count and maximum, per bucket and operation."""
    group_columns = ["bucket_name", "operation_name"]
    phases = metrics.select("metric_id", *group_columns, "duration_s").distinct()
    duration_stats = phases.groupBy(*group_columns).agg(
        F.count("*").alias("operation_count"),
        F.percentile_approx(
            "duration_s", list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("duration_s").alias("max_duration"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return duration_stats.select(
        *group_columns, "operation_count", *quantiles, "max_duration"
    )


def _total_aggregates() -> list[Column]:
    aggregates = (F.count("*"), F.count_if("succeeded"), F.sum("duration_s"))
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, _TOTAL_COLUMNS, strict=True)
    ]


def _summary_columns() -> list[Column]:
    total, successful, duration = map(F.col, _TOTAL_COLUMNS)
    return [
        total,
        successful,
        (total - successful).alias("failed_operations"),
        duration,
        F.zeroifnull(F.try_divide(duration, total)).alias("average_duration"),
        F.zeroifnull(percentage(successful, total)).alias("success_rate"),
    ]
