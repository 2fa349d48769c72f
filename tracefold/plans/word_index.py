"""An index of the words of all messages, for search term lists of any length.

Searching texts tests every term against every message.  The index is built once;
after that a list of terms reads only the rows of its own words, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.search import words_of
from tracefold.sources.storage import checkpoint_root

INDEX = "word string, export_id long, row_num long, positions array<long>"
_KEY = ["word", "export_id", "row_num"]


def _word_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per message and word of it, with all positions, from ``export_id, row_num, _words``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = pc.split_pattern(batch["_words"], " ")
        words, message = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        position = np.arange(len(words)) - np.searchsorted(message, np.arange(batch.num_rows))[message] + 1
        coded = words.dictionary_encode()
        group = message * len(coded.dictionary) + coded.indices.to_numpy()
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        first = order[starts]
        ends = pa.array(np.append(starts, len(words)), pa.int32())
        yield pa.RecordBatch.from_pydict({
            "word": words.take(pa.array(first)),
            "export_id": batch["export_id"].take(pa.array(message[first])),
            "row_num": batch["row_num"].take(pa.array(message[first])),
            "positions": pa.ListArray.from_arrays(ends, pa.array(position[order])),
        })


def word_index(messages: DataFrame) -> DataFrame:
    """``word, export_id, row_num, positions``: where each word stands in each message, counted from 1.

    A message's words are brought together where the message lies.  The rows are then dealt
    by ranges of the whole key and sorted, so a frequent word spreads over many tasks and
    files, and a search skips the files without its words.
    """
    checkpoint_root(messages.sparkSession)
    words = F.array_join(words_of(F.col("message_text")), " ")
    texts = messages.select("export_id", "row_num", words.alias("_words")).where("_words != ''")
    texts = texts.checkpoint()  # the ranges are measured before the rows are dealt
    return texts.mapInArrow(_word_positions, INDEX).repartitionByRange(*_KEY).sortWithinPartitions(*_KEY)


def term_messages(index: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``term, export_id, row_num``: the messages that each distinct term hits, from the index alone.

    A term hits a message where its words have consecutive positions.  A term without
    words hits nothing.
    """
    listed = index.sparkSession.createDataFrame([(term,) for term in dict.fromkeys(terms)], "term string")
    words = listed.select("term", words_of(F.col("term")).alias("_words"))
    words = words.select("term", F.size("_words").alias("_size"), F.posexplode("_words").alias("_at", "word"))
    # The caller's terms are a list in the driver's memory, so they may travel to every task.
    met = index.join(F.broadcast(words), "word")
    starts = F.transform("positions", lambda position: position - F.col("_at"))
    phrases = met.groupBy("term", "_size", "export_id", "row_num").agg(F.collect_list(starts).alias("_starts"))
    shared = F.aggregate("_starts", F.col("_starts")[0], F.array_intersect)
    whole = (F.size("_starts") == F.col("_size")) & (F.size(shared) > 0)
    return phrases.where(whole).select("term", "export_id", "row_num")


def word_index_job(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write the index of ``messages`` to ``path``, replacing an earlier one, and return it."""
    word_index(messages).write.mode("overwrite").parquet(path)
    return read_word_index(spark, path)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """The index that ``word_index_job`` wrote to ``path``."""
    return spark.read.schema(INDEX).parquet(path)
