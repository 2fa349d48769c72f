"""Write the output tables as CSV folders and read the message table back.

Text must survive the round trip byte for byte: nothing is trimmed, quotes
inside quoted fields are doubled, line breaks stay inside their field, and an
empty string is written as ``""`` while null is written as nothing.  On read
the quoted empty value is mapped back to an empty string through a sentinel,
so empty text and missing values stay distinct.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracefold.schemas import CLEAN_MESSAGES

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# Stands for a quoted empty field while reading; mapped back to "".
_EMPTY_SENTINEL = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "emptyValue": _EMPTY_SENTINEL,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become JSON text; everything else is written as is."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write one table as a CSV folder with a header, replacing earlier content."""
    _csv_ready(df).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write each table to ``<out_dir>/<name>``; return rows written per table.

    Row counts are read back from the written files, so they count what is on
    disk rather than re-running the producing plan.
    """
    spark = None
    counts = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        write_csv_table(df, path)
        spark = df.sparkSession
        counts[name] = read_csv_table(spark, path, _csv_schema(df.schema)).count()
    return counts


def _csv_schema(schema: T.StructType) -> T.StructType:
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            fields.append(T.StructField(f.name, T.StringType()))
        else:
            fields.append(f)
    return T.StructType(fields)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv_table`` with a declared schema."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    fixed = [
        F.when(F.col(f.name) == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*fixed)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message table as written by ``write_tables``, with its declared schema."""
    return read_csv_table(spark, path, CLEAN_MESSAGES)
