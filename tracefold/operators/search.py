"""Questions about given terms and given senders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.operators.reports import top_participants
from tracefold.sources.storage import checkpoint_root

DEFAULT_TERMS = ("see above", "Q3", "山", "automated notice")


def _words(text: Column) -> Column:
    """The words of a text in lower case, a space around each.

    A word starts with a letter or decimal digit and runs on over letters, digits
    and combining marks; a mark that follows no word character separates.
    """
    text = F.regexp_replace(F.lower(text), r"(?<![\p{L}\p{Nd}\p{M}])\p{M}+", " ")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{Nd}\p{M}]+", " ")), F.lit(" "))


def words_of(text: Column) -> Column:
    """The words of a text in lower case and in order, none for a null text."""
    word = F.lit(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*")
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), word, F.lit(0))


def term_hits(text: Column, terms: Sequence[str]) -> Column:
    """The terms that hit a text, each once and sorted by code point; none for a null text."""
    known = sorted(set(terms))

    def hits(words: Column) -> Column:
        found = [F.when(F.contains(words, _words(F.lit(t))) & (_words(F.lit(t)) != "  "), F.lit(t)) for t in known]
        return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")

    # The one-element array holds the words, so that they are worked out once for all terms.
    return F.transform(F.array(_words(F.coalesce(text, F.lit("")))), hits)[0]


def search_term_report(messages: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Messages, conversations and senders that each term hits, one row per distinct term.

    A term hits a message that has the term's words one after another as whole words,
    in any case.  A term without words hits nothing.
    """
    checkpoint_root(messages.sparkSession)
    terms = list(dict.fromkeys(terms))
    hits = term_hits(F.col("message_text"), terms).alias("_terms")
    marked = messages.select("export_id", "conv_seq", "sender_email", hits)
    marked = marked.checkpoint()  # read by message and by conversation
    by_message = (
        marked.select("sender_email", F.size("_terms").alias("_n"), F.explode("_terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_n") == 1).alias("unique_messages"),
            F.count_distinct("sender_email").alias("senders"),
        )
    )
    blocks = marked.groupBy("export_id", "conv_seq").agg(
        F.count(F.lit(1)).alias("_size"), F.array_distinct(F.flatten(F.collect_set("_terms"))).alias("_terms")
    )
    by_block = blocks.select("_size", F.explode("_terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("conversations"), F.sum("_size").alias("conversation_messages")
    )
    listed = messages.sparkSession.createDataFrame([(term,) for term in terms], "term string")
    columns = ["messages", "unique_messages", "conversations", "conversation_messages", "senders"]
    found = listed.join(by_message, "term", "left").join(by_block, "term", "left")
    return found.select("term", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns])


def sender_pairs_for(messages: DataFrame, senders: Sequence[str] | None = None) -> DataFrame:
    """Everyone who wrote in a conversation with one of ``senders``, and in how many.

    Without a list, the most active senders are taken.  The rows grow with the list
    times the members of a conversation, never with all pairs of its members.
    """
    if senders is None:
        listed = top_participants(messages).select("sender_email")
    else:
        listed = messages.sparkSession.createDataFrame([(s,) for s in senders], "sender_email string").distinct()
    conversation = ["export_id", "conversation_uid"]
    members = messages.where("conversation_uid IS NOT NULL").select(*conversation, "sender_email").distinct()
    chosen = members.join(listed, "sender_email", "left_semi").withColumnRenamed("sender_email", "listed_sender")
    together = members.withColumnRenamed("sender_email", "other_sender").join(chosen, conversation)
    return (
        together.where("listed_sender != other_sender")
        .groupBy("listed_sender", "other_sender")
        .agg(F.count(F.lit(1)).alias("shared_conversations"))
    )
