"""Catalog naming conventions and mappings from object keys to table names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.text import render

CSV_SUFFIX = ".csv"


def is_csv() -> Column:
    """Check whether ``object_key`` ends in ``.csv`` (case-sensitive)."""
    return F.col("object_key").endswith(CSV_SUFFIX)


def bucket_qualified_name(store_suffix: str) -> Column:
    """Build the qualified name for ``bucket_name``."""
    return render("default/s3/s3-{suffix}/{bucket_name}", suffix=F.lit(store_suffix))


def object_qualified_name(store_suffix: str) -> Column:
    """Build the qualified name assigned to a newly cataloged object."""
    return render("{bucket}/{object_key}", bucket=bucket_qualified_name(store_suffix))


def object_arn(store_suffix: str) -> Column:
    """Build the ARN that identifies an object in the catalog."""
    return render(
        "arn:aws:s3:::{bucket_name}-{suffix}/{object_key}", suffix=F.lit(store_suffix)
    )


def mapping_table() -> Column:
    """Return the table name used in descriptions: the uppercased object key without ``.csv``."""
    return F.upper(F.left("object_key", F.length("object_key") - len(CSV_SUFFIX)))


def lineage_table() -> Column:
    """Return the table name used for lineage: the uppercased object key up to its first dot.

    This maps dated exports to the same table.
    """
    return F.upper(F.substring_index("object_key", ".", 1))


def column_qualified_name() -> Column:
    """Build the qualified name of a catalog column."""
    return render("{table_qn}/{column_name}")
