"""Versioned tables for jobs and streams, stored as numbered Parquet folders.

Each write goes to a new folder and becomes visible only once committed. A job can therefore read a
table while replacing it, an interrupted write has no effect, and no data is overwritten. Each write's
label is its idempotency key: a write repeated by a resumed run or a replayed batch is skipped.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stewardry.operators.relational import last_per_key, union_all
from stewardry.sources.folder import Folder

_VERSION_NAME = re.compile(r"(\d+)-(snapshot|additions|changes)-(.+)")


class _Version(NamedTuple):
    name: str
    number: int
    kind: str
    label: str


class StoredTable:
    """A table that is replaced by a full snapshot on each write."""

    def __init__(self, folder: Folder, schema: StructType | str | None = None) -> None:
        self.folder = folder
        self._schema = schema

    def read(self) -> DataFrame | None:
        """Return the latest committed snapshot, or None if there is none."""
        latest_version = next(
            _filter_committed(self.folder, _list_versions(self.folder)), None
        )
        return (
            _read_versions(self.folder, self._schema, [latest_version.name])
            if latest_version
            else None
        )

    def replace(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` as a new snapshot and return the snapshot committed under ``label``."""
        return _read_versions(
            self.folder,
            self._schema,
            [_write_version_if_absent(self.folder, df, "snapshot", label)],
        )


class TableOverlay:
    """Inserts and updates to an input table, stored as merge-on-read layers.

    A row supersedes rows with the same ``key`` in older layers. A write stores only its own rows, the input is
    never copied, and filters are pushed down to every layer. Beyond ``max_layers``, layers are compacted into one.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, key: str, max_layers: int = 8
    ) -> None:
        self.folder = folder
        self._schema = schema
        self._key = key
        self._max_layers = max_layers

    def over(self, base_df: DataFrame) -> DataFrame:
        """Return ``base_df`` with all inserts and updates applied."""
        return self._stacked([("additions", base_df), *self._layers()])

    def write(self, df: DataFrame, label: str, are_new: bool = False) -> None:
        """Upsert full rows with unique keys. Set ``are_new`` for insert-only writes so readers can skip an anti join."""
        kind = "additions" if are_new else "changes"
        layers = self._layers()
        if len(layers) >= self._max_layers:
            kind, df = "snapshot", self._stacked([*layers, (kind, df)])
        _write_version_if_absent(self.folder, df, kind, label)

    def _layers(self) -> list[tuple[str, DataFrame]]:
        """Return the kind and DataFrame of each layer from the last compaction onward, oldest first."""
        layers = []
        for version in _filter_committed(self.folder, _list_versions(self.folder)):
            layers.insert(
                0,
                (
                    version.kind,
                    _read_versions(self.folder, self._schema, [version.name]),
                ),
            )
            if version.kind == "snapshot":
                break
        return layers

    def _stacked(self, layers: list[tuple[str, DataFrame]]) -> DataFrame:
        indexed_layers = [
            (kind, df.withColumn("_layer", F.lit(index)))
            for index, (kind, df) in enumerate(layers)
        ]
        merged_df = union_all(*(df for _, df in indexed_layers))
        superseding_keys = [
            df.select(self._key, "_layer")
            for kind, df in indexed_layers
            if kind != "additions"
        ]
        if superseding_keys:
            is_superseded = (F.col(self._key) == F.col("_key")) & (
                F.col("_layer") < F.col("_above")
            )
            merged_df = merged_df.join(
                union_all(*superseding_keys).toDF("_key", "_above"),
                is_superseded,
                "left_anti",
            )
        return merged_df.drop("_layer")


class KeyedTable:
    """A table that supports upserts. Reads return the latest row per ``key``, ordered by ``order_by``.

    An upsert writes only the changed rows, followed by a numbered manifest listing the active parts, so its
    cost is independent of the table's size and history. Every ``compact_every`` upserts, the newest parts
    are compacted. An older part is included only if the newer ones total at least half its size.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        key: Sequence[str],
        order_by: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self.folder = folder
        self._schema = schema
        self._key = key
        self._order = order_by
        self._compact_every = compact_every
        self._manifests = folder / "manifests"
        self._number = 0

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        parts = self._manifest()["parts"]
        if not parts:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
            return self.folder.spark.createDataFrame([], self._schema).limit(0)
        return self._merged(parts)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table has already been written to."""
        if not self._manifest()["parts"]:
            self._commit("initial", [self._write(df, "snapshot-initial")], 0)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert rows with unique keys. The write is skipped if the previous upsert had the same label."""
        manifest = self._manifest()
        if manifest["label"] == label:
            return
        parts = [*manifest["parts"], self._write(df, f"changes-{label}")]
        upsert_count = manifest["upserts"] + 1
        if upsert_count % self._compact_every == 0:
            parts_to_compact = [parts.pop()]
            while parts and parts[-1]["bytes"] <= 2 * sum(
                part["bytes"] for part in parts_to_compact
            ):
                parts_to_compact.append(parts.pop())
            parts.append(
                self._write(self._merged(parts_to_compact), f"snapshot-{label}")
            )
        self._commit(label, parts, upsert_count)

    def _commit(self, label: str, parts: list[dict], upsert_count: int) -> None:
        self._manifests.write_json(
            f"{self._number + 1}.json",
            {"label": label, "parts": parts, "upserts": upsert_count},
        )

    def _manifest(self) -> dict:
        """Return the latest manifest, using exponential search from the last known version."""
        step = 1
        while step:
            if self._manifests.has(f"{self._number + step}.json"):
                self._number, step = self._number + step, step * 2
            else:
                step //= 2
        if not self._number:
            return {"label": None, "parts": [], "upserts": 0}
        return self._manifests.read_json(f"{self._number}.json")

    def _write(self, df: DataFrame, label: str) -> dict:
        name = self.folder.unused(f"{self._number + 1:010d}-{label}")
        df.write.parquet(f"{self.folder.path}/{name}")
        return {"name": name, "bytes": (self.folder / name).size()}

    def _merged(self, parts: list[dict]) -> DataFrame:
        df = _read_versions(self.folder, self._schema, [part["name"] for part in parts])
        return df if len(parts) == 1 else last_per_key(df, self._key, self._order)


def _list_versions(folder: Folder) -> list[_Version]:
    """List the versions in the folder, newest first."""
    matches = filter(None, map(_VERSION_NAME.fullmatch, reversed(folder.names())))
    return [_Version(match[0], int(match[1]), match[2], match[3]) for match in matches]


def _filter_committed(
    folder: Folder, versions: Iterable[_Version]
) -> Iterator[_Version]:
    return (version for version in versions if folder.has(f"{version.name}/_SUCCESS"))


def _write_version_if_absent(
    folder: Folder, df: DataFrame, kind: str, label: str
) -> str:
    """Write a new version unless one is already committed under ``label``, and return the version name."""
    versions = _list_versions(folder)
    if committed := next(
        _filter_committed(
            folder, (version for version in versions if version.label == label)
        ),
        None,
    ):
        return committed.name
    name = f"{versions[0].number + 1 if versions else 1:010d}-{kind}-{label}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        f"{folder.path}/{name}"
    )
    return name


def _read_versions(
    folder: Folder, schema: StructType | str | None, names: Sequence[str]
) -> DataFrame:
    reader = folder.spark.read.schema(schema) if schema else folder.spark.read
    return reader.parquet(*(f"{folder.path}/{name}" for name in names))
