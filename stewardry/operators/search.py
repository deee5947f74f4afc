"""Batch catalog lookups by qualified name, by name substring and by tiered name matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import attributes, schema_text
from stewardry.functions.attributes import OBJECT, TABLE, is_active
from stewardry.functions.text import (
    first_matching_label,
    has_text,
    item_count,
    join_non_null,
    last_segment,
    empty_to_null,
    null_to_empty,
)
from stewardry.operators.relational import last_per_key, skew_join
from stewardry.operators.substring import aggregate_containing
from stewardry.sources.schemas import OBJECT_KEY


def lookup_asset_details(requests: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per detail request, with its ``outcome`` and the asset's details if found."""
    join_keys = ["qualified_name", "type_name"]
    detail_requests = requests.filter(F.col("request_kind") == "details").select(
        "request_id",
        empty_to_null("asset_qn").alias("qualified_name"),
        first_matching_label({OBJECT: F.col("asset_type") == "s3"}, TABLE).alias(
            "type_name"
        ),
    )
    details = assets.filter(is_active(OBJECT, TABLE)).select(
        *join_keys,
        "asset_id",
        "asset_name",
        attributes.effective_description().alias("description"),
        null_to_empty("readme").alias("readme"),
        join_non_null("owner_users").alias("owner_users"),
        join_non_null("owner_groups").alias("owner_groups"),
        "certificate_status",
        F.col("announcement.title").alias("announcement_title"),
        F.col("announcement.message").alias("announcement_message"),
        "created_by",
        "updated_by",
        F.timestamp_millis("create_time_ms").alias("create_time"),
        F.timestamp_millis("update_time_ms").alias("update_time"),
    )
    requested_assets = last_per_key(
        details.join(detail_requests.select(*join_keys).distinct(), join_keys),
        join_keys,
        ["asset_id"],
    )
    outcome = first_matching_label(
        {
            "invalid": F.col("qualified_name").isNull(),
            "found": F.col("asset_id").isNotNull(),
        },
        "not_found",
    )
    results = skew_join(detail_requests.distinct(), requested_assets, join_keys, "left")
    return results.select(
        "request_id", outcome.alias("outcome"), *details.drop(*join_keys).columns
    )


def search_objects_by_name(requests: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per search term, with the number of active objects whose name contains it and the first match."""
    search_requests = requests.filter(F.col("request_kind") == "search")
    search_terms = search_requests.select(
        "request_id", F.lower(last_segment("asset_qn")).alias("needle")
    ).filter(has_text("needle"))
    objects = assets.filter(is_active(OBJECT))
    matches = aggregate_containing(
        search_terms,
        objects.select("asset_id", F.lower("asset_name").alias("text")),
        F.count("*").alias("match_count"),
        F.min("asset_id").alias("asset_id"),
    )
    matches_with_names = skew_join(
        matches, objects.select("asset_id", "asset_name"), ["asset_id"]
    )
    request_counts = search_terms.groupBy("needle").agg(
        F.count_distinct("request_id").alias("request_count")
    )
    return request_counts.join(matches_with_names, "needle", "left").select(
        F.col("needle").alias("search_term"),
        "request_count",
        F.zeroifnull("match_count").alias("match_count"),
        F.col("asset_id").alias("first_asset_id"),
        F.col("asset_name").alias("first_asset_name"),
    )


def match_assets_by_tier(objects: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each object's best-matching active asset in any bucket, with that asset's documentation status.

    In tier 1 the asset name equals the object key, and in tier 2 it contains the key. Tiers 3 and 4 are the
    case-insensitive equivalents. The first tier with a match is used, with ties broken by lowest ``asset_id``.
    """
    candidates = assets.filter(is_active(OBJECT))
    documentation = candidates.select(
        "asset_id",
        "asset_name",
        attributes.effective_description().alias("description"),
        attributes.has_owners().alias("has_owners"),
        has_text("readme").alias("has_readme"),
        (
            item_count(schema_text.parse_schema_description(F.col("description"))) > 0
        ).alias("has_columns"),
    )
    matches = skew_join(
        _find_best_tiers(objects, candidates), documentation, ["asset_id"]
    )
    return skew_join(objects.select(*OBJECT_KEY), matches, ["object_key"], "left")


def _find_best_tiers(objects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the best ``tier`` and ``asset_id`` per distinct matched object key, using a single substring search."""
    key = F.col("object_key")
    text = F.col("text")
    needle = F.col("needle")

    def explode_case_variants(name: str) -> Column:
        return F.explode(F.array_distinct(F.array(name, F.lower(name))))

    keys = (
        objects.select(key)
        .distinct()
        .withColumn("needle", explode_case_variants("object_key"))
    )
    texts = candidates.withColumn("text", explode_case_variants("asset_name")).select(
        "asset_id",
        text,
        (text == F.col("asset_name")).alias("as_written"),
        (text == F.lower("asset_name")).alias("lowered"),
    )
    # Per tier: the case variant of the key to search for, and the extra condition a matching text must satisfy.
    tiers = {
        1: (key, F.col("as_written") & (text == needle)),
        2: (key, F.col("as_written")),
        3: (F.lower(key), F.col("lowered") & (text == needle)),
        4: (F.lower(key), F.col("lowered")),
    }
    min_id_aggregates, tier_matches = [], []
    for tier, (key_variant, condition) in tiers.items():
        min_id = F.col(f"tier_{tier}")
        min_id_aggregates.append(
            F.min(F.when(condition, F.col("asset_id"))).alias(f"tier_{tier}")
        )
        tier_match = F.struct(F.lit(tier).alias("tier"), min_id.alias("asset_id"))
        tier_matches.append(
            F.when((needle == key_variant) & min_id.isNotNull(), tier_match)
        )
    matches = skew_join(
        keys, aggregate_containing(keys, texts, *min_id_aggregates), ["needle"]
    )
    return (
        matches.groupBy(key)
        .agg(F.min(F.coalesce(*tier_matches)).alias("hit"))
        .select(key, "hit.*")
    )
