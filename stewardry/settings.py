"""Settings shared by all queries, jobs and streams."""

import os
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

# Environment variable a scheduler can set to pass the logical run time as an ISO 8601 string with a time zone.
NOW_ENV_VAR = "STEWARDRY_NOW"

_REQUIRED_SETTINGS = (
    "source_connection",
    "warehouse_connection",
    "source_path",
    "store_suffix",
)
_CHOICES = {
    "fallback_tags": ("rules", "keywords"),
    "winning_origin": ("last", "most_sensitive"),
}


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Configuration for the data estate and the run. Values are validated on construction to fail fast.

    Attributes:
        now: Logical run time, used to make runs reproducible. Defaults to ``STEWARDRY_NOW`` if set,
            otherwise the current time at the start of each run.
        output_dir: Shared directory for persisted tables, reports, models and streaming checkpoints.
            If unset, each call uses a new directory under ``spark.checkpoint.dir``.
        source_connection: Catalog connection name of the database that exports the files.
        warehouse_connection: Catalog connection name of the warehouse that loads the files.
        source_path: Qualified name of the source connection or any asset under it.
        store_suffix: Suffix that distinguishes this object store's connection and buckets in the catalog.
        fallback_tags: Tag source for objects without an LLM classification: ``rules`` or ``keywords``.
        winning_origin: Which classification an asset inherits when several objects are its lineage neighbors:
            that of the ``last`` object by bucket and key, or that of the ``most_sensitive``.
        lineage_depth: Maximum number of hops in a lineage neighborhood.
        model_url: Chat completions endpoint. If unset, no LLM is called.
        model_name: Name of the model to request from that endpoint.
        trigger_interval: Trigger interval for long-running streams, such as ``1 minute``. If unset, a
            stream processes the available data and stops.
        files_per_batch: Maximum input files per micro-batch; remaining files are deferred to the next batch.
        state_partitions: Number of state store partitions, fixed permanently when a stream first starts.
            Defaults to the session's shuffle partitions if explicitly set, otherwise one per core at that time.
    """

    now: datetime | None = None
    output_dir: str | None = None
    source_connection: str = "postgres-main"
    warehouse_connection: str = "snowflake-main"
    source_path: str = "default/postgres/1700000101"
    store_suffix: str = "main"
    fallback_tags: str = "rules"
    winning_origin: str = "last"
    lineage_depth: int = 3
    model_url: str | None = None
    model_name: str | None = None
    trigger_interval: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        missing = [name for name in _REQUIRED_SETTINGS if not getattr(self, name)]
        if self.model_url and not self.model_name:
            missing.append("model_name")
        if missing:
            raise SettingsError(f"missing required settings: {', '.join(missing)}")
        if self.now and self.now.tzinfo is None:
            raise SettingsError("now must carry a time zone")
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise SettingsError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        for name in ("lineage_depth", "files_per_batch", "state_partitions"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise SettingsError(f"{name} must be positive")

    def started(self) -> Self:
        """Return a copy of these settings with ``now`` resolved for the current run."""
        scheduled_time = os.getenv(NOW_ENV_VAR)
        return replace(
            self,
            now=self.now
            or (
                datetime.fromisoformat(scheduled_time)
                if scheduled_time
                else datetime.now(UTC)
            ),
        )

    @property
    def lineage_connection(self) -> str:
        """The connection that stores derived lineage: the first three segments of ``source_path``."""
        return "/".join(self.source_path.split("/")[:3])

    @property
    def now_ms(self) -> int:
        """``now`` in epoch milliseconds, the catalog's timestamp format."""
        return int(self.now.timestamp() * 1000)


DEFAULTS = Settings()
