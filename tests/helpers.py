"""Small builders for hand-written test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold import schemas


def export_rows(spark: SparkSession, records, export_id: int = 1) -> DataFrame:
    """Raw records ``(col1, col2)`` in file order, numbered ``ord`` 1, 2, ..."""
    data = [(export_id, i + 1, c1, c2) for i, (c1, c2) in enumerate(records)]
    return spark.createDataFrame(data, schemas.EXPORT_ROWS)


def rows_by(df: DataFrame, *key: str) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.orderBy(*key).collect()]
