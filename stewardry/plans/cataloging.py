"""Jobs that sync bucket objects to the catalog and validate their content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions import names, schema_text
from stewardry.functions.text import item_count, join_non_null
from stewardry.operators import catalog, discovery, file_scan, file_schema
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources import bucket_folders
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize

_SYNCED_COLUMNS = [*OBJECT_KEY, "action", "asset_id", "qualified_name", "description"]


def catalog_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the listed CSV objects with the catalog: keep existing assets and create the missing ones.

    Adds the new bucket and object assets to ``catalog_assets``. The sync is idempotent.
    Returns one row per object, with its asset ID from before the sync.
    """
    estate = Estate(spark, data_dir, settings)
    estate.check("object_listings", "file_lines", "catalog_assets")
    return sync_objects(estate).select(
        *_SYNCED_COLUMNS, "size_bytes", "last_modified", "etag"
    )


def incremental_discovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the CSV objects changed since each bucket's last successful run, and advance the scan state.

    Writes ``changed_objects`` before ``scan_state``, so an interrupted run loses no changes.
    """
    estate = Estate(spark, data_dir, settings)
    state = estate.read("scan_state")
    now = estate.settings.now
    changed_objects = estate.store(
        "changed_objects", discovery.changed_objects(estate.listings, state, now)
    )
    estate.store(
        "scan_state", discovery.advance_scan_state(estate.listings, state, now)
    )
    return changed_objects


def csv_line_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate every line against its file's header, and quarantine the invalid lines.

    Writes undecodable, malformed and overlong lines to ``quarantined_lines``. Returns the counts per file.
    """
    estate = Estate(spark, data_dir, settings)
    shape_counts = materialize(file_scan.count_line_shapes(estate.lines))
    estate.store(
        "quarantined_lines", file_scan.find_rejected_lines(estate.lines, shape_counts)
    )
    return file_scan.count_line_classes(shape_counts)


def scan_bucket_folders(
    spark: SparkSession, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the CSV files under ``{root}/{bucket_name}/``, and infer the schema of each.

    Writes and returns ``scanned_files``. An unreadable file is listed with ``readable`` set to false, and
    the reason is written to ``unreadable_files``.
    """
    return scan_listed_files(
        Estate(spark, root, settings), bucket_folders.list_files(spark, root)
    )


def scan_listed_files(estate: Estate, listing: DataFrame) -> DataFrame:
    """Like ``scan_bucket_folders``, for a listing of the estate's folder whose keys may have been rewritten."""
    files = materialize(listing.filter(names.is_csv()))
    lines, failures = bucket_folders.read_heads(
        files, estate.data_dir, file_schema.SAMPLE_ROWS
    )
    estate.store("unreadable_files", failures)
    scanned_files = file_schema.with_schemas(files, lines).select(
        *OBJECT_KEY,
        "size_bytes",
        F.col("columns").isNotNull().alias("readable"),
        item_count("columns").alias("column_count"),
        join_non_null(F.transform("columns", schema_text.typed_name), "; ").alias(
            "schema_text"
        ),
    )
    return estate.store("scanned_files", scanned_files)


def ingest_bucket_folders(
    spark: SparkSession, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the files under ``{root}/{bucket_name}/`` into the input tables used by all other jobs.

    Appends a listing of every file to ``object_listings``, and writes the CSV content to ``file_lines``
    and the reasons for missing schemas to ``unreadable_files``. Streams receive only the lines past each
    file's line count at the previous ingest. Returns each CSV file's size and line count.
    """
    return ingest_listed_files(
        Estate(spark, root, settings), bucket_folders.list_files(spark, root)
    )


def ingest_listed_files(estate: Estate, listing: DataFrame) -> DataFrame:
    """Like ``ingest_bucket_folders``, for a listing of the estate's folder whose keys may have been rewritten."""
    files = materialize(listing)
    csv_files = files.filter(names.is_csv())
    failures = estate.store(
        "unreadable_files", bucket_folders.read_heads(csv_files, estate.data_dir, 0)[1]
    )
    files_to_read = csv_files.join(
        failures.filter(F.col("reason") == bucket_folders.NOT_OPENED),
        OBJECT_KEY,
        "left_anti",
    )
    previous_lines = estate.stored("file_lines")
    if previous_lines is not None:
        files_to_read = files_to_read.join(
            _count_lines(previous_lines, "known_lines"), OBJECT_KEY, "left"
        )
    lines = estate.store(
        "file_lines",
        bucket_folders.read_all_lines(materialize(files_to_read), estate.data_dir),
    )
    estate.append(
        "object_listings",
        discovery.build_scan_listings(
            estate.log("object_listings"), files, estate.settings.now
        ),
    )
    sizes = csv_files.select(*OBJECT_KEY, "size_bytes")
    return sizes.join(_count_lines(lines, "line_count"), OBJECT_KEY, "left").fillna(0)


def report_unreadable_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    root: str | None = None,
) -> DataFrame:
    """Read the header of every listed CSV object from its bucket folder, and report why any have no schema.

    The folders are under ``root``, by default ``{data_dir}/buckets``. Writes and returns ``unreadable_files``.
    """
    estate = Estate(spark, data_dir, settings)
    root = root or f"{estate.data_dir}/buckets"
    return report_located_files(
        estate,
        bucket_folders.with_file_paths(
            discovery.list_csv_objects(estate.listings), root
        ),
        root,
    )


def report_located_files(estate: Estate, objects: DataFrame, root: str) -> DataFrame:
    """Like ``report_unreadable_files``, for objects that already have a file ``path`` column."""
    return estate.store(
        "unreadable_files", bucket_folders.read_heads(objects, root, 0)[1]
    )


def sync_objects(estate: Estate, bucket: str | None = None) -> DataFrame:
    """Catalog the CSV objects in one or all buckets, and return them with their sync action and header.

    The sync plan is persisted before the catalog is updated, so a resumed run can still report what it created.
    """
    suffix = estate.settings.store_suffix
    in_scope = F.col("bucket_name") == bucket if bucket else F.lit(True)
    records = discovery.build_object_records(estate.listings.filter(in_scope), suffix)
    plan = catalog.build_sync_plan(
        file_schema.with_schemas(records, estate.lines.filter(in_scope)),
        estate.assets,
        suffix,
    )
    plan = estate.store(
        "synced_objects",
        plan.select(*_SYNCED_COLUMNS, *catalog.OBJECT_METADATA, "header"),
    )
    estate.amend(
        "catalog_assets",
        catalog.build_missing_assets(estate.assets, plan, estate.settings),
        "sync",
        are_new=True,
    )
    return plan


def _count_lines(lines: DataFrame, output_column: str) -> DataFrame:
    return lines.groupBy(*OBJECT_KEY).agg(F.max("line_no").alias(output_column))
