"""The whole modelling run: staging, dimension, fact and three reports from one raw read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.plans.ingest import scheduled_feed_load
from lotwatch.plans.marts import availability_fact, site_dimension
from lotwatch.plans.quality import check_reconciliation, model_key_tests, require_no_rows
from lotwatch.plans.reports import hourly_trends, time_category_report, utilization
from lotwatch.plans.staging import staging
from lotwatch.session import configure, new_run_folder
from lotwatch.sources.lake import RecordTransform, identity
from lotwatch.sources.raw_table import read_raw_table
from lotwatch.sources.tables import read_raw, read_table

MODEL_NAMES = [
    "staging_observations",
    "carpark_dimension",
    "availability_fact",
    "carpark_utilization",
    "hourly_trends",
    "time_category_report",
]


def materialize(df: DataFrame, name: str, kind: str = "table", path: str | None = None) -> DataFrame:
    """Publish a model as a temporary view, or as a table replaced in full at ``path``."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if path is None:
        raise ValueError("a table needs a path")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def model_refresh(spark: SparkSession, raw: DataFrame, models_path: str) -> DataFrame:
    """Rebuild all models, each replacing its previous contents; return their row counts.

    Staging is computed once and every other model reads it, so all of them come from one consistent
    read of the raw table. The models are tested before any table is replaced: a repeated or missing
    key, or a report that doesn't count every fact row, fails the run and leaves the old tables.
    """
    configure(spark)
    root = models_path.rstrip("/")
    staged = staging(raw).checkpoint()
    builders = {
        "carpark_dimension": site_dimension,
        "availability_fact": availability_fact,
        "carpark_utilization": utilization,
        "hourly_trends": hourly_trends,
        "time_category_report": time_category_report,
    }
    built = {"staging_observations": staged} | {name: build(staged).checkpoint() for name, build in builders.items()}
    fact = built["availability_fact"]
    require_no_rows(model_key_tests(built["carpark_dimension"], fact), "model keys")
    reports = {name: built[name] for name in ("carpark_utilization", "hourly_trends", "time_category_report")}
    require_no_rows(check_reconciliation(fact, reports), "report totals")
    tables = {name: materialize(model, name, path=f"{root}/{name}") for name, model in built.items()}
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), "row_count"
        )
        for name in MODEL_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def model_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all models from the raw table into a new folder under the shared root."""
    return model_refresh(spark, read_raw(spark, tables_dir), new_run_folder(spark, "models"))


def feed_to_report(
    spark: SparkSession, responses: DataFrame, root: str, transform: RecordTransform = identity
) -> DataFrame:
    """Load feed responses, rebuild and test every model, and return the utilization report.

    The lake, raw table, quarantine and models lie under ``root``. Running again on the same responses
    changes nothing. The run stops with an error if a model's keys are repeated or missing.
    """
    scheduled_feed_load(
        spark, responses, f"{root}/lake", f"{root}/raw", f"{root}/quarantine", transform=transform
    )
    models = f"{root}/models"
    model_refresh(spark, read_raw_table(spark, f"{root}/raw"), models)
    return spark.read.parquet(f"{models}/carpark_utilization")


def feed_to_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run over all landed responses, from an empty raw table in a new folder."""
    return feed_to_report(
        spark, read_table(spark, tables_dir, "feed_responses"), new_run_folder(spark, "feed-to-report")
    )
