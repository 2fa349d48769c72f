"""Every query as a function of ``(spark, folder)``.

``folder`` holds the intake tables as parquet (``export_rows``, ``exports``,
``message_feed``, ``message_times``).  Each function loads what it needs with declared schemas
and returns a DataFrame; jobs that write output do so in a fresh folder under
the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold.operators import approx, audits, blocks, feed, graph, intake, presence, quality, replies, reports, search, timing
from tracefold.operators import messages as msg
from tracefold.operators.blocks import block_table
from tracefold.operators.records import sequence_records
from tracefold.plans import archive as _archive
from tracefold.plans import documents as _documents
from tracefold.plans import evidence as _evidence
from tracefold.plans import review as _review
from tracefold.plans import word_index as _word_index
from tracefold.plans.analysis import feed_features_job as _feed_features_job
from tracefold.plans.transform import transform_job as _transform_job
from tracefold.sources import tables
from tracefold.sources.message_csv import write_tables as _write_tables
from tracefold.sources.storage import checkpoint_root, fresh_folder

_TIMING_COLUMNS = ["export_id", "row_num", "conversation_uid", "conversation_datetime", "message_sequence"]


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.export_rows(spark, folder)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.clean_messages(_rows(spark, folder))


def _stored_messages(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The message table, or ``columns`` of it, stored for plans that read it more than once."""
    checkpoint_root(spark)
    return _messages(spark, folder).select(*(columns or ["*"])).checkpoint()


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return block_table(sequence_records(_rows(spark, folder)))


# Records and blocks.


def number_rows(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.operators.records import number_rows as run

    return run(_rows(spark, folder))


def segment_blocks(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.operators.records import segment_blocks as run

    return run(_rows(spark, folder))


def block_marker(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_marker(_rows(spark, folder))


def block_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_metadata(_rows(spark, folder))


def block_datetime(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_datetime(_rows(spark, folder))


def flag_uuid(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.flag_uuid(_rows(spark, folder))


# The message table and its single-rule views.


def select_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.select_messages(_rows(spark, folder))


def clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _messages(spark, folder)


def flag_deleted(spark: SparkSession, folder: str) -> DataFrame:
    return msg.flag_deleted(_messages(spark, folder))


def conversation_keys(spark: SparkSession, folder: str) -> DataFrame:
    return msg.conversation_keys(_messages(spark, folder))


def message_length(spark: SparkSession, folder: str) -> DataFrame:
    return msg.message_length(_messages(spark, folder))


def propagate_deleted(spark: SparkSession, folder: str) -> DataFrame:
    return msg.propagate_deleted(_messages(spark, folder))


def sequence_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.sequence_messages(_messages(spark, folder))


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return msg.conversation_summary(_messages(spark, folder))


# Reports.


def conversations_with_deleted_messages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversations_with_deleted_messages(_messages(spark, folder))


def participant_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.participant_activity(_messages(spark, folder))


def conversation_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversation_volume(_messages(spark, folder))


def timeline_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.timeline_activity(_messages(spark, folder))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_activity(_messages(spark, folder))


def top_participants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_participants(_messages(spark, folder))


def participant_activity_by_export(spark: SparkSession, folder: str) -> DataFrame:
    return reports.participant_activity_by_export(_messages(spark, folder))


def deleted_conversation_participants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.deleted_conversation_participants(msg.conversation_summary(_messages(spark, folder)))


def sender_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sender_first_last_seen(_messages(spark, folder))


def sender_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sender_case_variants(_messages(spark, folder))


# Timing features.


def order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return timing.order_messages(_stored_messages(spark, folder, *_TIMING_COLUMNS))


def message_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    columns = [*_TIMING_COLUMNS, "sender_email", "message_status"]
    return timing.message_time_gaps(_stored_messages(spark, folder, *columns))


def conversation_duration(spark: SparkSession, folder: str) -> DataFrame:
    return timing.conversation_duration(_messages(spark, folder))


def burst_activity(spark: SparkSession, folder: str) -> DataFrame:
    return timing.burst_activity(_stored_messages(spark, folder, *_TIMING_COLUMNS, "message_text"))


# Quality.


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_messages(_messages(spark, folder))


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_totals(msg.conversation_summary(_messages(spark, folder)))


# Audits.


def non_message_records(spark: SparkSession, folder: str) -> DataFrame:
    return audits.non_message_records(sequence_records(_rows(spark, folder)))


def empty_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return audits.empty_blocks(_blocks(spark, folder))


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_records(_rows(spark, folder))


def traceability_audit(spark: SparkSession, folder: str) -> DataFrame:
    seq = sequence_records(_rows(spark, folder))
    return audits.traceability_audit(msg.messages_from_sequence(seq), seq)


def na_token_messages(spark: SparkSession, folder: str) -> DataFrame:
    return audits.na_token_messages(_messages(spark, folder))


def marker_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return audits.marker_reuse(sequence_records(_rows(spark, folder)))


def metadata_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.metadata_conflicts(sequence_records(_rows(spark, folder)))


def late_metadata_blocks(spark: SparkSession, folder: str) -> DataFrame:
    seq = sequence_records(_rows(spark, folder))
    return audits.late_metadata_blocks(seq, block_table(seq))


def export_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.export_gaps(sequence_records(_rows(spark, folder)))


def identifier_quality_by_export(spark: SparkSession, folder: str) -> DataFrame:
    return audits.identifier_quality_by_export(_blocks(spark, folder))


def unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unparsed_dates(_blocks(spark, folder))


def deleted_message_context(spark: SparkSession, folder: str) -> DataFrame:
    return audits.deleted_message_context(_stored_messages(spark, folder))


# Intake reports joined to the manifest.


def export_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return intake.export_inventory(sequence_records(_rows(spark, folder)), tables.exports(spark, folder))


def activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return intake.activity_rollup(_messages(spark, folder), tables.exports(spark, folder))


def custodian_activity(spark: SparkSession, folder: str) -> DataFrame:
    return intake.custodian_activity(_messages(spark, folder), tables.exports(spark, folder))


def platform_summary(spark: SparkSession, folder: str) -> DataFrame:
    return intake.platform_summary(_messages(spark, folder), tables.exports(spark, folder))


# Sketches and graph.


def approx_distinct_participants(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_participants(_messages(spark, folder))


def approx_message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_message_length_quantiles(_messages(spark, folder))


def approx_top_senders(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_senders(_messages(spark, folder))


def sender_network_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.sender_network_components(_messages(spark, folder))


# Live capture.


def feed_message_state(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_message_state(tables.message_feed(spark, folder))


def feed_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_time_gaps(tables.message_feed(spark, folder))


def feed_conversation_duration(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_conversation_duration(tables.message_feed(spark, folder))


def feed_burst_activity(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_burst_activity(tables.message_feed(spark, folder))


def deletion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return feed.deletion_episodes(tables.message_feed(spark, folder))


# Messages with their own send times.


def _timed_messages(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    checkpoint_root(spark)
    messages = msg.messages_from_sequence(sequence_records(_rows(spark, folder)), keep=["ord"])
    messages = messages.select("export_id", "ord", "row_num", "conv_seq", "sender_email", *columns)
    return replies.with_send_times(messages, tables.message_times(spark, folder)).checkpoint()


def session_summary_by_export(spark: SparkSession, folder: str) -> DataFrame:
    return replies.session_summary_by_export(_timed_messages(spark, folder, "conversation_uid", "message_status"))


def reply_network(spark: SparkSession, folder: str) -> DataFrame:
    return replies.reply_network(_timed_messages(spark, folder, "message_sequence"))


def parallel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return presence.parallel_sessions(_timed_messages(spark, folder))


def sender_activity_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return presence.sender_activity_peaks(_timed_messages(spark, folder))


# Given terms and senders.


def search_term_report(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_term_report(_messages(spark, folder))


def sender_pairs_for(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["export_id", "conversation_uid", "sender_email", "message_text"]
    return search.sender_pairs_for(_stored_messages(spark, folder, *columns, "conv_seq"))


def elusion_sample(spark: SparkSession, folder: str) -> DataFrame:
    return _review.elusion_sample(_review.mark_hits(_messages(spark, folder)), tables.exports(spark, folder))


# Jobs that write output.


def evidence_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _evidence.evidence_manifest_job(spark, _rows(spark, folder), fresh_folder(spark, "evidence"))


def review_set_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "review")
    return _review.review_set_job(spark, _messages(spark, folder), tables.exports(spark, folder), out)


def conversation_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["conversation_uid", "conversation_datetime", "message_text", "message_status"]
    messages = _timed_messages(spark, folder, *columns)
    return _documents.conversation_documents_job(spark, messages, fresh_folder(spark, "documents"))


def word_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return _word_index.word_index_job(spark, _messages(spark, folder), fresh_folder(spark, "word-index"))


def message_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    messages = _timed_messages(spark, folder, "conversation_datetime", "message_text", "message_status")
    posts = feed.feed_message_state(tables.message_feed(spark, folder))
    return _archive.message_archive_job(spark, messages, posts, fresh_folder(spark, "archive"))


def transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform job into a fresh output folder; rows written per table."""
    result = _transform_job(spark, _rows(spark, folder), fresh_folder(spark, "transform"))
    return result.to_frame(spark)


def feed_features_job(spark: SparkSession, folder: str) -> DataFrame:
    result = _feed_features_job(
        spark, tables.message_feed(spark, folder), fresh_folder(spark, "feed-features")
    )
    return result.to_frame(spark)


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nine output tables as CSV folders; rows written per table."""
    messages = _stored_messages(spark, folder)
    nine = {
        "clean_messages": messages,
        "conversation_summary": msg.conversation_summary(messages),
        "conversations_with_deleted_messages": reports.conversations_with_deleted_messages(messages),
        "participant_activity": reports.participant_activity(messages),
        "conversation_volume": reports.conversation_volume(messages),
        "timeline_activity": reports.timeline_activity(messages),
        "message_time_gaps": timing.message_time_gaps(messages),
        "conversation_duration": timing.conversation_duration(messages),
        "burst_activity": timing.burst_activity(messages),
    }
    counts = _write_tables(nine, fresh_folder(spark, "tables"))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")




# Streaming jobs: each reads its table as a stream into fresh folders.


def _stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = fresh_folder(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import feed as sf

    out, ckpt = _stream_folders(spark, "feed-dedup")
    return sf.stream_feed_dedup(spark, sf.feed_stream(spark, tables.stream_path(folder, "message_feed")), out, ckpt)


def stream_feed_message_state(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import feed as sf

    out, ckpt = _stream_folders(spark, "feed-state")
    return sf.stream_feed_message_state(
        spark, sf.feed_stream(spark, tables.stream_path(folder, "message_feed")), out, ckpt
    )


def stream_hourly_feed_activity(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import feed as sf

    out, ckpt = _stream_folders(spark, "feed-hourly")
    return sf.stream_hourly_feed_activity(
        spark, sf.feed_stream(spark, tables.stream_path(folder, "message_feed")), out, ckpt
    )


def stream_hourly_activity_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import feed as sf

    out, ckpt = _stream_folders(spark, "feed-hourly-watermarked")
    return sf.stream_hourly_activity_watermarked(
        spark, sf.feed_stream(spark, tables.stream_path(folder, "message_feed")), out, ckpt
    )


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import feed as sf

    out, ckpt = _stream_folders(spark, "feed-late")
    return sf.stream_late_arrivals(spark, sf.feed_stream(spark, tables.stream_path(folder, "message_feed")), out, ckpt)


def stream_conversation_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import feed as sf

    out, ckpt = _stream_folders(spark, "feed-sessions")
    return sf.stream_conversation_sessions(
        spark, sf.feed_stream(spark, tables.stream_path(folder, "message_feed")), out, ckpt
    )


def stream_spoliation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import feed as sf

    out, ckpt = _stream_folders(spark, "feed-alerts")
    return sf.stream_spoliation_alerts(spark, sf.feed_stream(spark, tables.stream_path(folder, "message_feed")), out, ckpt)


def stream_land_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import exports as se

    out, ckpt = _stream_folders(spark, "land-export-rows")
    stream = se.export_rows_stream(spark, tables.stream_path(folder, "export_rows"))
    return se.stream_land_export_rows(spark, stream, out, ckpt)


def stream_clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    from tracefold.streaming import exports as se

    out, ckpt = _stream_folders(spark, "stream-messages")
    stream = se.export_rows_stream(spark, tables.stream_path(folder, "export_rows"))
    return se.stream_clean_messages(spark, stream, out, ckpt)


# Every public function defined above is a query of (spark, folder).
__all__ = sorted(
    name
    for name, value in dict(globals()).items()
    if not name.startswith("_") and callable(value) and getattr(value, "__module__", "") == __name__
)
