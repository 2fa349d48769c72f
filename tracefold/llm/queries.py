"""The operators over the text tables of a folder, with production settings."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm import toxicity as toxic
from tracefold.llm.bpe import encode_documents
from tracefold.llm.embedding_dedup import embedding_duplicates
from tracefold.llm.exact_dedup import exact_duplicates
from tracefold.llm.license_scan import scan_licenses
from tracefold.llm.near_duplicates import near_duplicates
from tracefold.llm.packing import pack_documents
from tracefold.llm.passage_dedup import remove_repeated_passages
from tracefold.llm.pseudonyms import replace_personal_data
from tracefold.llm.site_lines import drop_site_boilerplate
from tracefold.llm.token_alignment import add_link_counts, align_documents
from tracefold.llm.token_counts import count_tokens
from tracefold.sources.tables import load_table

#: Session setting with the secret key of the pseudonyms.
PSEUDONYM_KEY_SETTING = "spark.tracefold.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key, which links equal values over runs; without one, a new key for this run."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, None) or secrets.token_hex(32)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near duplicates and its number of links."""
    return near_duplicates(load_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents."""
    return scan_licenses(load_table(spark, folder, "documents"))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id: never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, from a classifier fitted on labels that are not held out."""
    docs = load_table(spark, folder, "documents")
    labels = load_table(spark, folder, "labels").where(~held_out())
    model = toxic.train(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxic.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of each web page without the lines its site repeats."""
    return drop_site_boilerplate(load_table(spark, folder, "pages"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector with its near duplicates and the one that represents them."""
    return embedding_duplicates(load_table(spark, folder, "embeddings"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by linked pseudonyms."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, pseudonym_key(spark))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    return exact_duplicates(load_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return remove_repeated_passages(load_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = encode_documents(load_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = pack_documents(load_table(spark, folder, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document, with a digest of the groups of tokens that go together."""
    aligned = align_documents(load_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = add_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a window of 2,048 tokens."""
    return count_tokens(load_table(spark, folder, "documents"))
