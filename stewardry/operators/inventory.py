"""PII inventory built from the classifications stored in the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.attributes import OBJECT, TABLE, is_active, is_type
from stewardry.functions.pii_names import HIGH, LOW, MEDIUM, PII_TYPES, RESTRICTED
from stewardry.functions.text import (
    split_comma_list,
    first_matching_label,
    matching_labels,
)

SOURCES = ("postgres", "s3", "snowflake")

# Maps each dashboard sensitivity band to its summary metric.
SENSITIVITY_BANDS = {
    "High/Restricted": "high_sensitivity_assets",
    "Medium": "medium_sensitivity_assets",
    "Low": "low_sensitivity_assets",
}


def list_scanned_assets(assets: DataFrame) -> DataFrame:
    """Return one row per active object or table and matching source (``scanned_as``), with its stored classification."""
    connection = F.col("connection_name")
    sources = matching_labels(
        {
            "postgres": is_type(TABLE) & connection.contains("postgres"),
            "s3": is_type(OBJECT),
            "snowflake": is_type(TABLE) & connection.contains("snowflake"),
        }
    )
    return assets.filter(is_active(TABLE, OBJECT)).withColumns(
        {
            "scanned_as": F.explode(sources),
            "has_pii": F.col("pii_metadata.has_pii").eqNullSafe("Yes"),
            "sensitivity_level": F.coalesce(
                "pii_metadata.sensitivity_level", F.lit(LOW)
            ),
        }
    )


def count_assets(assets: DataFrame) -> DataFrame:
    """Aggregate the inventory in a single pass into one row with ``summary``, ``by_source`` and ``by_pii_type``."""
    has_pii = F.col("has_pii")
    level = F.col("sensitivity_level")

    def count_for_source(source: str) -> Column:
        matches_source = F.col("scanned_as") == source
        return F.struct(
            F.count_if(matches_source).alias("total"),
            F.count_if(matches_source & has_pii).alias("with_pii"),
        )

    def count_for_pii_type(pii_type: str) -> Column:
        return F.zeroifnull(
            F.sum(
                F.array_size("types") - F.array_size(F.array_remove("types", pii_type))
            )
        )

    summary = F.struct(
        F.count("*").alias("total_assets_scanned"),
        F.count_if(has_pii).alias("assets_with_pii"),
        F.count_if(level.isin(HIGH, RESTRICTED)).alias("high_sensitivity_assets"),
        F.count_if(level == MEDIUM).alias("medium_sensitivity_assets"),
        F.count_if(level == LOW).alias("low_sensitivity_assets"),
    )
    scanned_assets = list_scanned_assets(assets).withColumn(
        "types", F.when(has_pii, split_comma_list(F.lower("pii_metadata.pii_types")))
    )
    return scanned_assets.agg(
        summary.alias("summary"),
        F.struct(*(count_for_source(source).alias(source) for source in SOURCES)).alias(
            "by_source"
        ),
        F.struct(
            *(count_for_pii_type(pii_type).alias(pii_type) for pii_type in PII_TYPES)
        ).alias("by_pii_type"),
    )


def sensitive_assets(assets: DataFrame) -> DataFrame:
    """Return the scanned assets that contain PII, with their CIA ratings and compliance tags."""
    lowercase_qn = F.lower("qualified_name")
    source_system = first_matching_label(
        {
            source: lowercase_qn.contains(source)
            for source in ("postgres", "snowflake", "s3")
        },
        "unknown",
    )
    ratings = [
        F.when(
            F.col("cia_rating").isNotNull(),
            F.coalesce(f"cia_rating.{aspect}", F.lit(LOW)),
        ).alias(aspect)
        for aspect in ("confidentiality", "integrity", "availability")
    ]
    pii_assets = list_scanned_assets(assets).filter("has_pii")
    return pii_assets.select(
        "asset_id",
        "scanned_as",
        "asset_name",
        "qualified_name",
        "type_name",
        source_system.alias("source_system"),
        "sensitivity_level",
        F.array_remove(split_comma_list("pii_metadata.pii_types"), "None").alias(
            "pii_types"
        ),
        split_comma_list("pii_metadata.sensitive_columns").alias("sensitive_columns"),
        F.array_compact(F.coalesce("tag_names", F.array())).alias("compliance_tags"),
        *ratings,
    )


def counts_by_item(counts: DataFrame) -> DataFrame:
    """Unpivot the ``count_assets`` result to one row per ``section`` and ``item``."""
    sections = {
        "summary": counts.schema["summary"].dataType.names,
        "by_source": [
            f"{source}.{metric}"
            for source in SOURCES
            for metric in ("total", "with_pii")
        ],
        "by_pii_type": PII_TYPES,
    }
    rows = [
        (F.lit(section), F.lit(path.replace(".", "_")), F.col(f"{section}.{path}"))
        for section, paths in sections.items()
        for path in paths
    ]
    return _unpivot(counts, ["section", "item", "asset_count"], rows)


def counts_by_source(counts: DataFrame) -> DataFrame:
    """Unpivot the ``count_assets`` result to one row per source."""
    rows = [
        (
            F.lit(source),
            F.col(f"by_source.{source}.total"),
            F.col(f"by_source.{source}.with_pii"),
        )
        for source in SOURCES
    ]
    return _unpivot(counts, ["source", "total", "with_pii"], rows)


def counts_by_type(counts: DataFrame) -> DataFrame:
    """Unpivot the ``count_assets`` result to one row per PII type."""
    rows = [
        (F.lit(pii_type), F.col(f"by_pii_type.{pii_type}")) for pii_type in PII_TYPES
    ]
    return _unpivot(counts, ["pii_type", "count"], rows)


def chart_series(counts: DataFrame) -> DataFrame:
    """Unpivot the ``count_assets`` result to numbered series for the source, PII type and sensitivity charts."""
    charts = {
        "by_source": {source: f"by_source.{source}.total" for source in SOURCES},
        "by_pii_type": {pii_type: f"by_pii_type.{pii_type}" for pii_type in PII_TYPES},
        "by_sensitivity": {
            band: f"summary.{metric}" for band, metric in SENSITIVITY_BANDS.items()
        },
    }
    rows = []
    for chart, series in charts.items():
        for series_no, (name, path) in enumerate(series.items(), start=1):
            with_pii = (
                F.col(f"by_source.{name}.with_pii")
                if chart == "by_source"
                else F.lit(None)
            )
            rows.append(
                (F.lit(chart), F.lit(name), F.lit(series_no), F.col(path), with_pii)
            )
    return _unpivot(
        counts, ["chart", "series_name", "series_no", "asset_count", "with_pii"], rows
    )


def _unpivot(
    counts: DataFrame, columns: list[str], rows: list[tuple[Column, ...]]
) -> DataFrame:
    return counts.select(
        F.stack(F.lit(len(rows)), *(value for row in rows for value in row)).alias(
            *columns
        )
    )
