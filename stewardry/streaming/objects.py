"""Streaming queries over bucket listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions import names
from stewardry.functions.text import first_matching_label
from stewardry.operators import catalog, discovery
from stewardry.operators.relational import union_all
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.stored import KeyedTable
from stewardry.streaming.runner import (
    append_to_table,
    for_each_batch,
    filter_by_batch_keys,
)

_OBJECT_ASSETS_SCHEMA = """
    bucket_name string, object_key string, action string, asset_id bigint, qualified_name string,
    listing_id bigint, listed_at timestamp, size_bytes bigint, last_modified timestamp, etag string"""

_FIRST_SEEN_SCHEMA = "bucket_name string, object_key string, qualified_name string, listing_id bigint, listed_at timestamp"


def stream_object_discovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append a metadata record to ``object_sightings`` for each incoming CSV object listing, exactly once."""
    estate = Estate(spark, data_dir, settings)
    listings = (
        estate.stream("object_listings")
        .filter(names.is_csv())
        .dropDuplicates(["listing_id"])
    )
    metadata_df = discovery.with_object_metadata(listings, settings.store_suffix)
    return append_to_table(
        estate,
        "object_sightings",
        metadata_df.drop("arn", "file_name", "mapping_table"),
    )


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Initialize ``object_assets`` from the catalog's objects, then upsert incoming listings.

    The table keeps the latest listing per object, so a late-arriving listing never overwrites a newer one.
    """
    estate = Estate(spark, data_dir, settings)
    table = KeyedTable(
        estate.table_folder("object_assets"),
        _OBJECT_ASSETS_SCHEMA,
        OBJECT_KEY,
        discovery.LISTING_ORDER,
    )
    catalog_objects = catalog.latest_object_assets(estate.assets, "qualified_name")
    table.initialize(catalog_objects.withColumn("action", F.lit("untouched")))

    def upsert_listings(listings: DataFrame, label: str) -> None:
        target_df = table.read()
        existing_assets = filter_by_batch_keys(listings, target_df, OBJECT_KEY).select(
            *OBJECT_KEY, "asset_id", F.col("qualified_name").alias("known_name")
        )
        latest_listings = discovery.with_object_metadata(
            discovery.get_latest_listings(listings), settings.store_suffix
        )
        merged_df = latest_listings.join(
            existing_assets, OBJECT_KEY, "left"
        ).withColumns(
            {
                "action": first_matching_label(
                    {catalog.CREATED: F.col("asset_id").isNull()}, "updated"
                ),
                "qualified_name": F.coalesce("known_name", "qualified_name"),
            }
        )
        table.upsert(merged_df.select(*target_df.columns), label)

    for_each_batch(
        estate, "object_assets", estate.stream("object_listings"), upsert_listings
    )
    return table.read().drop("listed_at")


def stream_first_seen_objects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record each uncataloged CSV object in ``first_seen_objects`` the first time it is listed.

    Batches are deduplicated against the table itself, so an object is recorded once, however late it reappears.
    """
    estate = Estate(spark, data_dir, settings)
    table = KeyedTable(
        estate.table_folder("first_seen_objects"),
        _FIRST_SEEN_SCHEMA,
        OBJECT_KEY,
        discovery.LISTING_ORDER,
    )

    def insert_new_objects(listings: DataFrame, label: str) -> None:
        existing_keys = union_all(
            catalog.object_assets(estate.assets).select(*OBJECT_KEY),
            table.read().select(*OBJECT_KEY),
        )
        first_listings = listings.groupBy(*OBJECT_KEY).agg(
            F.min(F.struct(*discovery.LISTING_ORDER)).alias("listing")
        )
        new_objects = first_listings.join(
            filter_by_batch_keys(listings, existing_keys, OBJECT_KEY),
            OBJECT_KEY,
            "left_anti",
        )
        qualified_name = names.object_qualified_name(settings.store_suffix).alias(
            "qualified_name"
        )
        table.upsert(
            new_objects.select(
                *OBJECT_KEY, qualified_name, "listing.listing_id", "listing.listed_at"
            ),
            label,
        )

    for_each_batch(
        estate,
        "first_seen_objects",
        estate.stream("object_listings").filter(names.is_csv()),
        insert_new_objects,
    )
    return table.read()
