"""The end-to-end governance pipeline: catalog, rebuild lineage, classify, tag, propagate and report.

Each phase reads the persisted output of earlier phases. To resume an interrupted run, restart it with
the same output folder; it skips completed steps and reports the same results as an uninterrupted run.
If ``now`` has changed, the interrupted run completes with its original ``now``, and a new run follows.
"""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.operators import (
    catalog,
    lineage_upkeep,
    run_metrics,
    table_lineage,
    write_back,
)
from stewardry.operators.relational import union_all
from stewardry.plans import classifying
from stewardry.plans.cataloging import sync_objects
from stewardry.plans.journal import Journal
from stewardry.plans.lineage import RebuildResult, rebuild_lineage
from stewardry.plans.metrics_log import DISCOVERY, ENHANCEMENT, LINEAGE, MetricsLog
from stewardry.plans.reports import write_inventory
from stewardry.settings import DEFAULTS, Settings, SettingsError
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY

RULES = "rules"
MODEL = "model"

_INPUT_TABLES = (
    "object_listings",
    "file_lines",
    "catalog_assets",
    "catalog_columns",
    "lineage_processes",
)

# Maps each operation to the counter used as its item count.
_ITEM_COUNTERS = {
    DISCOVERY: "assets_cataloged",
    LINEAGE: "lineage_objects",
    ENHANCEMENT: "pii_assets",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Options for a single run.

    Attributes:
        classifier: ``rules``, ``model`` to use stored LLM responses, or None to stop
            after the lineage phase.
        propagate: Whether to run propagation and the inventory after classification.
        bucket: Catalog and classify only this bucket. Cataloged objects in other buckets keep their lineage.
        dry_run: Validate settings and inputs and report the parameters, but write nothing.
    """

    classifier: str | None = RULES
    propagate: bool = True
    bucket: str | None = None
    dry_run: bool = False

    def __post_init__(self) -> None:
        if self.classifier not in (RULES, MODEL, None):
            raise SettingsError(
                f"classifier must be {RULES!r}, {MODEL!r} or None, not {self.classifier!r}"
            )


@dataclass(frozen=True)
class RunResult:
    """The run's JSON ``report`` and, except for dry runs, its counters per bucket and per object."""

    report: dict
    buckets: DataFrame | None = None
    objects: DataFrame | None = None


def run(estate: Estate, options: RunOptions) -> RunResult:
    """Execute the pipeline. Errors are recorded in the run's folder and then re-raised."""
    parameters = {
        "data_dir": estate.data_dir,
        **asdict(options),
        **asdict(estate.settings),
    }
    inputs = (
        [*_INPUT_TABLES, "model_responses"]
        if options.classifier == MODEL
        else _INPUT_TABLES
    )
    if options.dry_run:
        estate.check(*inputs)
        _log.info("dry run with %s", parameters)
        return RunResult({"success": True, "parameters": parameters})

    journal = Journal(estate.output / "runs", parameters)
    if journal.now != estate.settings.now:
        run(
            Estate(
                estate.spark, estate.data_dir, replace(estate.settings, now=journal.now)
            ),
            options,
        )
        journal = Journal(estate.output / "runs", parameters)
    with journal:
        estate.run_id = journal.run_id
        with journal.phase("check"):
            estate.check(*inputs)
        journal.register()
        metrics = MetricsLog(estate, options.bucket)
        try:
            return _run_phases(estate, options, journal, metrics)
        finally:
            journal.report["metrics"] = {"run_id": metrics.run_id} | metrics.summary()


def governance_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    propagate: bool = True,
) -> DataFrame:
    """Run the full pipeline with rule-based classification and no LLM. Returns counters per bucket."""
    result = run(Estate(spark, data_dir, settings), RunOptions(RULES, propagate))
    return result.buckets.drop("pii_classifications")


def governance_run_with_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    propagate: bool = True,
) -> DataFrame:
    """Run the full pipeline, describing and classifying from stored LLM responses. Returns counters per bucket.

    An invalid response affects only its own object. If ``propagate`` is false, propagation and inventory are skipped.
    """
    result = run(Estate(spark, data_dir, settings), RunOptions(MODEL, propagate))
    return result.buckets.drop("assets_created", "lineage_objects", "column_links")


def catalog_lineage_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    bucket: str | None = None,
    classifier: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Catalog the objects and rebuild the lineage, as in a triggered run. Returns a summary per object.

    See ``RunOptions`` for the options. A dry run returns its parameters instead.
    """
    result = run(
        Estate(spark, data_dir, settings),
        RunOptions(classifier, bucket=bucket, dry_run=dry_run),
    )
    if dry_run:
        parameters = [
            (name, str(value)) for name, value in result.report["parameters"].items()
        ]
        return spark.createDataFrame(parameters, "parameter string, value string")
    return result.objects


def run_phase_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the pipeline, and return the records it appended to ``run_metrics`` with each operation's totals."""
    estate = Estate(spark, data_dir, settings)
    report = run(estate, RunOptions(RULES)).report
    metrics = estate.read("run_metrics")
    totals = run_metrics.summarize(metrics).filter(F.col("scope") == "operation")
    phase_no = F.array_position(
        F.lit(list(_ITEM_COUNTERS)), F.col("operation_name")
    ).cast("int")
    item_count = F.element_at(
        F.lit([report["counters"][name] for name in _ITEM_COUNTERS.values()]), phase_no
    )
    current_metrics = metrics.filter(
        F.col("run_id") == report["metrics"]["run_id"]
    ).join(totals, "operation_name")
    return current_metrics.select(
        *("operation_name", phase_no.alias("phase_no"), "succeeded", "duration_s"),
        *(
            item_count.cast("bigint").alias("item_count"),
            "total_operations",
            "failed_operations",
            "success_rate",
        ),
    )


def _run_phases(
    estate: Estate, options: RunOptions, journal: Journal, metrics: MetricsLog
) -> RunResult:
    with metrics.operation(DISCOVERY), journal.phase("catalog"):
        objects = sync_objects(estate, options.bucket)
    with metrics.operation(LINEAGE), journal.phase("lineage"):
        lineage = rebuild_lineage(
            estate, _get_cataloged_objects(estate) if options.bucket else objects
        )
    counter_dfs = [
        _select_counters(
            objects,
            assets_cataloged=F.lit(True),
            assets_created=F.col("action") == catalog.CREATED,
        ),
        _select_counters(
            lineage.matches, lineage_objects=table_lineage.has_both_tables()
        ),
        _select_counters(lineage.links, column_links=F.lit(True)),
    ]
    if options.classifier:
        with metrics.operation(ENHANCEMENT):
            counter_dfs += _classify(
                estate,
                options,
                journal,
                objects.select(*OBJECT_KEY, "qualified_name", "header"),
            )
    with journal.phase("count"):
        bucket_counters = estate.store(
            "run_counters", _sum_counters(union_all(*counter_dfs), "bucket_name")
        )
        journal.report["counters"] = (
            _sum_counters(bucket_counters.drop("bucket_name")).first().asDict()
        )
    return RunResult(
        journal.report, bucket_counters, _build_object_summary(objects, lineage)
    )


def _classify(
    estate: Estate, options: RunOptions, journal: Journal, objects: DataFrame
) -> list[DataFrame]:
    """Run classification and, if enabled, propagation and inventory. Returns the counter DataFrames."""
    use_llm = options.classifier == MODEL
    with journal.phase("classify"):
        insights = (
            classifying.model_insights if use_llm else classifying.rule_insights
        )(estate, objects)
        text_columns = classifying.DESCRIPTION_COLUMNS if use_llm else ()
        updated_assets = write_back.enrich_assets(
            estate.assets, insights, text_columns, classified_at=estate.settings.now
        )
        estate.amend("catalog_assets", updated_assets, "classify")
    counters = {"fallback_descriptions": F.col("used_fallback")} if use_llm else {}
    counters |= {
        "pii_classifications": F.col("is_classified"),
        "pii_assets": F.col("has_pii"),
        "tagged_assets": F.size("catalog_tags") > 0,
    }
    if not options.propagate:
        return [
            _select_counters(
                insights, **counters, propagated_to=F.lit(False), failed=F.lit(False)
            )
        ]

    with journal.phase("propagate"):
        propagation_counts, _ = classifying.propagate(estate, insights)
    with journal.phase("inventory"):
        write_inventory(estate)
    return [
        _select_counters(insights, **counters),
        propagation_counts.select("bucket_name", "propagated_to", "failed"),
    ]


def _get_cataloged_objects(estate: Estate) -> DataFrame:
    """Return the listed objects that have an asset, across all buckets. A rebuild replaces all of their lineage."""
    return views.get_objects_with_qualified_names(estate).filter(
        F.col("action") == catalog.EXISTING
    )


def _select_counters(df: DataFrame, **counters: Column) -> DataFrame:
    return df.select(
        "bucket_name",
        *(condition.cast("int").alias(name) for name, condition in counters.items()),
    )


def _sum_counters(df: DataFrame, *group_columns: str) -> DataFrame:
    counter_columns = [name for name in df.columns if name not in group_columns]
    return df.groupBy(*group_columns).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counter_columns)
    )


def _build_object_summary(objects: DataFrame, lineage: RebuildResult) -> DataFrame:
    link_counts = lineage.links.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("column_links")
    )
    return (
        lineage.matches.join(objects.select(*OBJECT_KEY, "action"), OBJECT_KEY)
        .join(link_counts, OBJECT_KEY, "left")
        .join(
            lineage_upkeep.count_processes(lineage.processes), "qualified_name", "left"
        )
        .withColumnRenamed("outcome", "lineage_outcome")
        .select(
            *OBJECT_KEY,
            "action",
            "qualified_name",
            "lineage_outcome",
            "process_count",
            "column_links",
        )
        .fillna(0)
    )
