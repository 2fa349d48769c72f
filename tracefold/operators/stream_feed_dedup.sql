SELECT DISTINCT event_id, kind, target_event_id, conversation_ref, sender_email, sent_at, received_at, message_text FROM message_feed
