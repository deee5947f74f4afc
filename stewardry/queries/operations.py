"""Queries over the operational metrics of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import run_metrics
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate


def run_metrics_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize counts, durations and success rates of timed phases across all runs, overall and per operation."""
    estate = Estate(spark, data_dir, settings)
    return run_metrics.summarize(estate.read("run_metrics"))


def approx_run_duration_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate duration quantiles (typical and worst case) per operation and bucket."""
    estate = Estate(spark, data_dir, settings)
    return run_metrics.compute_duration_quantiles(estate.read("run_metrics"))
