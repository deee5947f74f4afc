"""Streaming aggregation of run metrics."""

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import run_metrics
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.streaming.runner import upsert_aggregate


def stream_run_metric_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain counts, durations and success rates per day and operation in ``daily_run_metrics``.

    Daily windows never close, so a late-arriving metric is still counted in its event-time window.
    """
    estate = Estate(spark, data_dir, settings)
    daily_metrics = run_metrics.summarize_daily(estate.stream("run_metrics"))
    return upsert_aggregate(
        estate,
        "daily_run_metrics",
        daily_metrics,
        ["window_start", "operation_name"],
        "total_operations",
    )
