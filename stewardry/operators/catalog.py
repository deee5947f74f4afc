"""Reconcile discovered objects with the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.functions import names, schema_text
from stewardry.functions.attributes import ACTIVE, BUCKET, OBJECT, is_active, is_type
from stewardry.functions.text import first_matching_label, render, trimmed
from stewardry.operators.numbering import max_appended_id, surrogate_id
from stewardry.operators.relational import (
    explode_numbered,
    last_per_key,
    skew_join,
    union_all,
)
from stewardry.settings import Settings
from stewardry.sources.schemas import OBJECT_KEY

EXISTING = "existing"
CREATED = "created"

OBJECT_METADATA = [
    "arn",
    "size_bytes",
    "last_modified",
    "etag",
    "storage_class",
    "content_type",
]


def object_assets(assets: DataFrame) -> DataFrame:
    """Return the catalog's object assets in any status, with ``asset_name`` renamed to ``object_key``."""
    objects = assets.filter(is_type(OBJECT) & F.col("bucket_name").isNotNull())
    return objects.withColumnRenamed("asset_name", "object_key")


def latest_object_assets(assets: DataFrame, *attributes: str) -> DataFrame:
    """Return the ``asset_id`` and given attributes of the most recently cataloged asset per bucket and key."""
    candidates = object_assets(assets).select(*OBJECT_KEY, "asset_id", *attributes)
    return last_per_key(candidates, OBJECT_KEY, ["asset_id"])


def reconcile(
    objects: DataFrame, assets: DataFrame, store_suffix: str, *attributes: str
) -> DataFrame:
    """Add ``action``, ``asset_id``, ``qualified_name`` and the given asset attributes to each object.

    Existing objects keep their asset's qualified name, even if it is stale. New objects are marked for
    creation with a name derived from their path.
    """
    existing_assets = latest_object_assets(assets, "qualified_name", *attributes)
    joined = objects.drop("qualified_name").join(existing_assets, OBJECT_KEY, "left")
    return joined.withColumns(
        {
            "action": first_matching_label(
                {CREATED: F.col("asset_id").isNull()}, EXISTING
            ),
            "qualified_name": F.coalesce(
                "qualified_name", names.object_qualified_name(store_suffix)
            ),
        }
    )


def build_sync_plan(
    records: DataFrame, assets: DataFrame, store_suffix: str
) -> DataFrame:
    """Run ``reconcile`` on object records with schemas, adding a schema ``description`` for new objects."""
    plan = reconcile(records, assets, store_suffix, "description")
    new_description = F.when(
        F.col("action") == CREATED,
        schema_text.format_schema_description(F.col("columns")),
    )
    return plan.withColumn(
        "description", new_description.otherwise(F.col("description"))
    )


def build_missing_assets(
    assets: DataFrame, plan: DataFrame, settings: Settings
) -> DataFrame:
    """Build an asset row for each bucket and object from ``build_sync_plan`` that is not yet in the catalog."""
    suffix = F.lit(settings.store_suffix)
    objects = plan.filter(F.col("action") == CREATED).select(
        F.lit(OBJECT).alias("type_name"),
        F.col("object_key").alias("asset_name"),
        "bucket_name",
        "qualified_name",
        "description",
        F.struct(*OBJECT_METADATA).alias("object_metadata"),
    )
    buckets = plan.select(
        F.lit(BUCKET).alias("type_name"),
        render("{bucket_name}-{suffix}", suffix=suffix).alias("asset_name"),
        "bucket_name",
        names.bucket_qualified_name(settings.store_suffix).alias("qualified_name"),
    )
    natural_key = ["type_name", "asset_name", "bucket_name"]
    missing_assets = union_all(
        objects.join(assets.filter(is_type(OBJECT)), natural_key, "left_anti"),
        buckets.distinct().join(
            assets.filter(is_type(BUCKET)), "asset_name", "left_anti"
        ),
    )
    return missing_assets.withColumns(
        {
            "asset_id": max_appended_id(assets, "asset_id") + surrogate_id(natural_key),
            "connection_name": render("s3-{suffix}", suffix=suffix),
            "status": F.lit(ACTIVE),
            "create_time_ms": F.lit(settings.now_ms),
            "update_time_ms": F.lit(settings.now_ms),
        }
    )


def extract_recorded_schemas(assets: DataFrame) -> DataFrame:
    """Parse the schema recorded in each object asset's description into one row per column."""
    recorded_schema = schema_text.parse_schema_description(F.col("description"))
    entries = explode_numbered(
        assets.filter(is_type(OBJECT)), recorded_schema, "entry_no", "entry"
    )
    return entries.select("asset_id", "entry_no", "entry.*")


def detect_schema_drift(schemas: DataFrame, assets: DataFrame) -> DataFrame:
    """Return file columns that were added, removed or changed type since the catalog recorded the schema."""
    recorded_schemas = latest_object_assets(assets, "description").select(
        *OBJECT_KEY,
        schema_text.parse_schema_description(F.col("description")).alias("recorded")
    )
    current_columns = F.transform(
        "columns",
        lambda column: F.struct(
            trimmed(column["column_name"]).alias("column_name"),
            column["inferred_type"].alias("column_type"),
        ),
    )
    joined = schemas.join(recorded_schemas, OBJECT_KEY).withColumn(
        "recorded_count", F.array_size("recorded")
    )
    combined_columns = F.when(
        F.col("recorded_count") > 0, F.concat("recorded", current_columns)
    )
    entries = explode_numbered(joined, combined_columns, "entry_no", "entry")
    is_recorded = F.col("entry_no") <= F.col("recorded_count")
    comparison = entries.groupBy(
        *OBJECT_KEY, F.lower("entry.column_name").alias("column_key")
    ).agg(
        F.max_by("entry.column_type", F.when(is_recorded, F.col("entry_no"))).alias(
            "recorded_type"
        ),
        F.max_by("entry.column_type", F.when(~is_recorded, F.col("entry_no"))).alias(
            "current_type"
        ),
    )
    recorded_type = F.col("recorded_type")
    current_type = F.col("current_type")
    type_changed = (recorded_type != current_type) & (
        recorded_type != schema_text.UNKNOWN_TYPE
    )
    change_kind = first_matching_label(
        {
            "added": recorded_type.isNull(),
            "removed": current_type.isNull(),
            "retyped": type_changed,
        }
    )
    changes = comparison.select(
        *OBJECT_KEY,
        "column_key",
        change_kind.alias("change_kind"),
        recorded_type,
        current_type
    )
    return changes.filter(F.col("change_kind").isNotNull())


def find_orphaned_assets(assets: DataFrame, listings: DataFrame) -> DataFrame:
    """Return active object assets that no scan has listed or that a newer asset has superseded."""
    listed_keys = listings.select(*OBJECT_KEY).distinct()
    latest_ids = (
        object_assets(assets)
        .groupBy(*OBJECT_KEY)
        .agg(F.max("asset_id").alias("superseded_by"))
    )
    active_assets = assets.filter(is_active(OBJECT)).withColumn(
        "object_key", F.col("asset_name")
    )
    joined = skew_join(
        active_assets, latest_ids.join(listed_keys, OBJECT_KEY), OBJECT_KEY, "left"
    )
    superseded_by = F.col("superseded_by")
    reason = first_matching_label(
        {
            "not_listed": superseded_by.isNull(),
            "superseded": superseded_by > F.col("asset_id"),
        }
    )
    candidates = joined.select(
        "asset_id", "bucket_name", "asset_name", reason.alias("reason"), superseded_by
    )
    return candidates.filter(F.col("reason").isNotNull())
