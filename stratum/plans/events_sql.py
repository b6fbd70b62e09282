"""DuckDB SQL stating the expected results for the event jobs."""

EVENT_PROPERTIES_SQL = """
SELECT event_id, user_id, event_type, TRY_CAST(json_extract(props, '$.k') AS INTEGER) AS prop_k FROM events
"""

PURCHASE_FOLLOWUPS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events)
SELECT p.event_id, p.user_id, p.ts, p.ts + INTERVAL 29 HOUR AS follow_up_until, p.ts + INTERVAL 27 MONTH AS warranty_until,
       (SELECT count(*) FROM e WHERE e.user_id = p.user_id AND e.ts > p.ts AND e.ts <= p.ts + INTERVAL 29 HOUR) AS events_in_window
FROM e p WHERE p.event_type = 'purchase'
"""
