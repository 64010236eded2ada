SELECT customer_id, event_id, "timestamp", event_type, product_viewed, session_duration_seconds, received_at
FROM behavioral_log
