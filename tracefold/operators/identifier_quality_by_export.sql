SELECT export_id, count(*) AS conversations,
    count(*) FILTER (WHERE conversation_id_is_uuid) AS uuid_ids,
    count(*) FILTER (WHERE conversation_id IS NOT NULL AND NOT conversation_id_is_uuid) AS other_ids,
    count(*) FILTER (WHERE conversation_id IS NULL) AS missing_ids
FROM block_attributes WHERE message_count > 0 GROUP BY export_id
