"""Append a run's operation timings to ``run_metrics``, which the metric queries and the stream read."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stewardry.operators.numbering import max_appended_id
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import SCHEMAS

# The operations of a governance run, in execution order.
DISCOVERY = "s3_discovery"
LINEAGE = "lineage_building"
ENHANCEMENT = "ai_enhancement"

ALL_BUCKETS = "*"


class MetricsLog:
    """Times the operations of one run attempt. Their records share a new, previously unused ``run_id``."""

    def __init__(self, estate: Estate, bucket: str | None) -> None:
        log = estate.log("run_metrics")
        last_ids = estate.spark.range(1).select(
            *(max_appended_id(log, name) for name in ("metric_id", "run_id"))
        )
        self._last_metric_id, last_run_id = last_ids.first()
        self.run_id = last_run_id + 1
        self._estate = estate
        self._bucket = bucket or ALL_BUCKETS
        self._records: list[dict] = []
        self._started = time.monotonic()

    @contextmanager
    def operation(self, name: str) -> Iterator[None]:
        """Time the enclosed block and append its metric record on exit, including the error if it fails."""
        started = time.monotonic()
        try:
            yield
        except Exception as error:
            self._record(name, started, f"{type(error).__name__}: {error}")
            raise
        self._record(name, started, None)

    def summary(self) -> dict:
        """Return the same aggregates as ``run_metrics.summarize`` for this attempt's records."""
        total = len(self._records)
        successful = sum(record["succeeded"] for record in self._records)
        duration = sum(record["duration_s"] for record in self._records)
        return {
            "total_operations": total,
            "successful_operations": successful,
            "failed_operations": total - successful,
            "total_duration": duration,
            "average_duration": duration / max(total, 1),
            "success_rate": 100 * successful / max(total, 1),
        }

    def _record(self, name: str, started: float, error: str | None) -> None:
        duration = time.monotonic() - started
        start_time = self._estate.settings.now + timedelta(
            seconds=started - self._started
        )
        record = {
            "metric_id": self._last_metric_id + len(self._records) + 1,
            "run_id": self.run_id,
            "bucket_name": self._bucket,
            "operation_name": name,
            "start_time": start_time,
            "end_time": start_time + timedelta(seconds=duration),
            "duration_s": duration,
            "succeeded": error is None,
            "error_message": error,
            "metadata_json": json.dumps({"run": self._estate.run_id}),
        }
        self._records.append(record)
        schema = StructType.fromDDL(SCHEMAS["run_metrics"])
        columns = (
            F.lit(record[field.name]).cast(field.dataType).alias(field.name)
            for field in schema
        )
        self._estate.append(
            "run_metrics", self._estate.spark.range(1, numPartitions=1).select(*columns)
        )
