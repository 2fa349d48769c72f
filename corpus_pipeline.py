"""From raw documents to packed training sequences, stage by stage.

Each stage is ``(name, function)``; the function takes ``(spark, docs, folder)``
and returns the documents for the next stage, the last one the packed pieces.
``run`` writes every stage as Parquet, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm import toxicity
from tracefold.llm.exact_dedup import drop_repeats
from tracefold.llm.near_duplicates import drop_near_duplicates
from tracefold.llm.packing import pack_documents
from tracefold.llm.pseudonyms import replace_personal_data
from tracefold.llm.queries import pseudonym_key
from tracefold.sources.storage import fresh_folder
from tracefold.sources.tables import load_table


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below one half, learning from the folder's labels."""
    model = toxicity.train(docs, load_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model) < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_repeats(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms, and count the characters anew."""
    hidden = replace_personal_data(docs, pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        target = fresh_folder(spark, name)
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
