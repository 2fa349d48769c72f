"""Shared pieces of the batch jobs: table output and job results."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracefold.sources.message_csv import read_csv_table, write_csv_table

FORMATS = ("parquet", "csv")

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass
class JobResult:
    """Rows written per table, plus any totals the job reports."""

    tables: dict[str, int]
    totals: dict[str, int] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession, name_column: str = "table_name") -> DataFrame:
        schema = T.StructType([
            T.StructField(name_column, T.StringType()),
            T.StructField("row_count", T.LongType()),
        ])
        return spark.createDataFrame(sorted(self.tables.items()), schema)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one table, replacing earlier content at ``path``."""
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        write_csv_table(df, path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table`` with its declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")


def write_and_count(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet"
) -> dict[str, int]:
    """Write every table under ``out_dir`` and count the rows that landed on disk."""
    counts = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        write_table(df, path, fmt)
        counts[name] = read_table(spark, path, _flat_schema(df.schema, fmt), fmt).count()
    return counts


def _flat_schema(schema: T.StructType, fmt: str) -> T.StructType:
    if fmt != "csv":
        return schema
    return T.StructType([
        T.StructField(f.name, T.StringType())
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
        else f
        for f in schema.fields
    ])
