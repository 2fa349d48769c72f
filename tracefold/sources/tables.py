"""Load the intake tables from a folder of parquet files with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracefold import schemas

_DECLARED: dict[str, T.StructType] = {
    "export_rows": schemas.EXPORT_ROWS,
    "exports": schemas.EXPORTS,
    "message_feed": schemas.MESSAGE_FEED,
    "message_times": schemas.MESSAGE_TIMES,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """The table as the input of a stream, whether it is one file or a folder of part files.

    A stream takes a plain path for a folder, but looks up what a pattern names first.
    """
    return os.path.join(folder, f"{name}[.]parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Declaring the schema lets Spark prune columns and push filters into the
    parquet scan without a schema-inference pass over the files.
    """
    schema = _DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "export_rows")


def exports(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "exports")


def message_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "message_feed")


def message_times(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "message_times")
