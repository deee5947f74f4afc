"""Discover CSV objects from raw bucket listings."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.functions import names
from stewardry.functions.text import last_segment, trimmed
from stewardry.operators.numbering import max_appended_id, surrogate_id
from stewardry.operators.relational import last_per_key, skew_join
from stewardry.sources.schemas import OBJECT_KEY

LISTING_ORDER = ["listed_at", "listing_id"]

# Lookback window for buckets with no valid last-run watermark.
DEFAULT_LOOKBACK = timedelta(days=30)

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def build_scan_listings(
    listings: DataFrame, files: DataFrame, now: datetime
) -> DataFrame:
    """Build the listing rows to append, one per file found by a directory scan.

    File systems have no ETags, so one is derived from the file's size and modification time.
    """
    null_string = F.lit(None).cast("string")
    return files.select(
        (max_appended_id(listings, "listing_id") + surrogate_id(OBJECT_KEY)).alias(
            "listing_id"
        ),
        F.lit(now).alias("listed_at"),
        *OBJECT_KEY,
        "size_bytes",
        "last_modified",
        F.hex(F.xxhash64("size_bytes", "last_modified")).alias("etag"),
        null_string.alias("storage_class"),
        null_string.alias("content_type"),
    )


def list_csv_objects(listings: DataFrame) -> DataFrame:
    """Return the distinct bucket and key of every CSV object ever listed."""
    return listings.filter(names.is_csv()).select(*OBJECT_KEY).distinct()


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each CSV object."""
    return last_per_key(listings.filter(names.is_csv()), OBJECT_KEY, LISTING_ORDER)


def with_object_metadata(listings: DataFrame, store_suffix: str) -> DataFrame:
    """Normalize object store metadata and add the names derived from bucket and key."""
    return listings.withColumns(
        {
            "etag": F.btrim("etag", F.lit('"')),
            "storage_class": F.coalesce("storage_class", F.lit("STANDARD")),
            "content_type": F.coalesce("content_type", F.lit("text/csv")),
            "arn": names.object_arn(store_suffix),
            "qualified_name": names.object_qualified_name(store_suffix),
            "file_name": last_segment("object_key"),
            "mapping_table": names.mapping_table(),
            "lineage_table": names.lineage_table(),
        }
    )


def build_object_records(listings: DataFrame, store_suffix: str) -> DataFrame:
    """Build one metadata record per CSV object from its latest listing."""
    return with_object_metadata(get_latest_listings(listings), store_suffix).drop(
        *LISTING_ORDER
    )


def changed_objects(
    listings: DataFrame, scan_state: DataFrame, now: datetime
) -> DataFrame:
    """Return the CSV objects modified strictly after their bucket's last-run watermark."""
    last_run = trimmed("last_run")
    watermark = F.when(
        last_run.rlike(_ISO_TIMESTAMP_PATTERN),
        F.concat(last_run, F.lit("Z")).try_cast("timestamp"),
    )
    watermarks = scan_state.select("bucket_name", watermark.alias("mark"))
    latest = get_latest_listings(
        listings.select(*OBJECT_KEY, *LISTING_ORDER, "last_modified", "size_bytes")
    )
    with_watermarks = skew_join(latest, watermarks, ["bucket_name"], "left").select(
        *OBJECT_KEY,
        "last_modified",
        "size_bytes",
        F.coalesce("mark", F.lit(now - DEFAULT_LOOKBACK)).alias("modified_since"),
        F.col("mark").isNull().alias("used_default"),
    )
    return with_watermarks.filter(F.col("last_modified") > F.col("modified_since"))


def advance_scan_state(
    listings: DataFrame, scan_state: DataFrame, now: datetime
) -> DataFrame:
    """Return the scan state with ``now`` upserted as the ``last_run`` of every listed bucket."""
    run_timestamp = now.astimezone(UTC).replace(tzinfo=None).isoformat()
    scanned_buckets = (
        listings.select("bucket_name")
        .distinct()
        .withColumn("this_run", F.lit(run_timestamp))
    )
    joined = scan_state.join(scanned_buckets, "bucket_name", "full")
    return joined.select(
        "bucket_name", F.coalesce("this_run", "last_run").alias("last_run")
    )
