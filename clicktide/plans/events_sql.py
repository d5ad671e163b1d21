"""Reference DuckDB SQL for the event queries, used by the tests to validate the Spark jobs."""

VALID_EVENTS = """
SELECT event_id, user_id, event_type, ts, epoch_us(ts) AS micros
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""

EVENTS_TOP_USERS = f"""
WITH counts AS (
    SELECT epoch_ms(time_bucket(INTERVAL 6 HOUR, ts)) + step * 21600000 AS window_end_ms,
           event_type, user_id, count(*) AS event_count
    FROM (SELECT *, unnest(range(1, 5)) AS step FROM ({VALID_EVENTS}))
    WHERE event_type IS NOT NULL
    GROUP BY ALL
)
SELECT window_end_ms, event_type, row_number() OVER board AS rank, user_id, event_count
FROM counts
WINDOW board AS (PARTITION BY window_end_ms, event_type ORDER BY event_count DESC, user_id)
QUALIFY rank <= 3
"""

EVENTS_NEXT_MATCH = f"""
SELECT event_id, user_id, micros AS first_us, lead(micros) OVER history AS next_us,
       CASE WHEN next_us IS NULL OR next_us - micros >= 86400000000 THEN 'timeout'
            WHEN lead(event_type) OVER history = 'purchase' THEN 'matched'
            ELSE 'interrupted' END AS status
FROM ({VALID_EVENTS})
WINDOW history AS (PARTITION BY user_id ORDER BY micros, event_id, event_type NULLS FIRST)
QUALIFY event_type = 'signup'
"""

EVENTS_ERROR_BURSTS = f"""
WITH placed AS ({VALID_EVENTS}),
deadlines AS (SELECT DISTINCT user_id, micros + 86400000000 AS deadline_us FROM placed)
SELECT placed.user_id, deadline_us, min(micros) AS first_us, count(*) AS error_count
FROM placed ASOF JOIN deadlines ON placed.user_id = deadlines.user_id AND micros <= deadline_us
WHERE event_type = 'error'
GROUP BY ALL
HAVING error_count >= 2
"""
