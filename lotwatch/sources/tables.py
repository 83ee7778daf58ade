"""Reading the stored tables of a deployment: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwatch.functions.records import conform_raw
from lotwatch.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw observation table, conformed to its twelve declared columns."""
    return conform_raw(read_table(spark, tables_dir, "carpark_raw"))


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that jobs write to, or no rows where none has written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
