"""Column expressions for the attributes of catalog assets, columns and processes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.text import first_non_empty, has_text, item_count

TABLE = "Table"
VIEW = "View"
OBJECT = "S3Object"
BUCKET = "S3Bucket"
DASHBOARD = "Dashboard"
ASSET_PROCESS = "Process"
COLUMN_PROCESS = "ColumnProcess"

ACTIVE = "ACTIVE"
DELETED = "DELETED"


def is_type(*type_names: str) -> Column:
    """Check whether the row has one of the given types, regardless of status."""
    return F.col("type_name").isin(*type_names)


def is_active(*type_names: str) -> Column:
    """Check whether the row is active and, if types are given, has one of them."""
    active = F.col("status") == ACTIVE
    return active & is_type(*type_names) if type_names else active


def effective_description() -> Column:
    """Return the user-written description, falling back to the generated one."""
    return first_non_empty("user_description", "description")


def has_description() -> Column:
    """Check whether either description is non-empty."""
    return has_text("user_description") | has_text("description")


def has_owners() -> Column:
    """Check whether at least one user or group is listed as an owner."""
    return item_count("owner_users") + item_count("owner_groups") > 0


def column_sort_key() -> Column:
    """Return the sort key for a table's columns: ordinal (null as 0), then column ID."""
    return F.struct(F.coalesce("ordinal", F.lit(0)).alias("ordinal"), "column_id")
