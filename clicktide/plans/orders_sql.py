"""DuckDB reference queries used by the tests to verify the order jobs."""

VALID_EVENTS = (
    "SELECT * FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL"
)

MATCH_AUDIT_SELECT = """
SELECT seq AS create_seq, order_id, event_time AS created_time,
       CASE WHEN coalesce(lead(event_time) OVER life - event_time, 900) >= 900 THEN 'timeout'
            WHEN lead(event_type) OVER life = 'pay' THEN 'matched'
            ELSE 'interrupted' END AS status,
       lead(seq) OVER life AS next_seq, lead(event_type) OVER life AS next_type,
       lead(event_time) OVER life AS next_time
FROM steps
WINDOW life AS (PARTITION BY order_id ORDER BY event_time, seq)
QUALIFY event_type = 'create'
"""

ORDER_MATCH_AUDIT = f"WITH steps AS ({VALID_EVENTS}) {MATCH_AUDIT_SELECT}"

ORDER_OUTCOMES = f"""
SELECT create_seq, order_id, replace(audit.status, 'matched', 'success') AS status, created_time,
       if(audit.status = 'matched', next_time, created_time + 900) AS resolved_time
FROM ({ORDER_MATCH_AUDIT}) AS audit
WHERE audit.status <> 'interrupted'
"""

ORDER_OUTCOMES_RELAXED = f"""
WITH steps AS ({VALID_EVENTS})
SELECT made.seq AS create_seq, made.order_id,
       if(count(paid.seq) > 0, 'success', 'timeout') AS status, made.event_time AS created_time,
       coalesce(min(paid.event_time), made.event_time + 900) AS resolved_time
FROM steps AS made LEFT JOIN steps AS paid
  ON paid.order_id = made.order_id AND paid.event_type = 'pay'
 AND (paid.event_time, paid.seq) > (made.event_time, made.seq)
 AND paid.event_time < made.event_time + 900
WHERE made.event_type = 'create'
GROUP BY made.seq, made.order_id, made.event_time
"""

ORDER_TIMEOUT_RATE = f"""
SELECT (created_time // 300 + step) * 300000 AS window_end_ms, count(*) AS created_count,
       count(*) FILTER (status = 'matched') AS success_count,
       count(*) FILTER (status = 'timeout') AS timeout_count,
       count(*) FILTER (status = 'interrupted') AS interrupted_count,
       timeout_count / created_count AS timeout_rate
FROM (SELECT *, unnest(range(1, 13)) AS step FROM ({ORDER_MATCH_AUDIT}))
GROUP BY window_end_ms
"""

PAYMENT_DELAYS = f"""
WITH steps AS ({VALID_EVENTS}),
made AS (
    SELECT order_id, min(event_time) AS created FROM steps WHERE event_type = 'create' GROUP BY ALL
)
SELECT DATE '1970-01-01' + (created // 86400)::INT AS created_date,
       min(event_time - created) AS delay
FROM made JOIN steps USING (order_id)
WHERE event_type = 'pay' AND event_time >= created
GROUP BY order_id, created
"""

PAYMENT_OUTAGES = f"""
WITH raised AS (
    SELECT *, timeout_rate >= 0.4 AND created_count >= 20 AS alarms,
           window_end_ms - 300000 * row_number() OVER (ORDER BY window_end_ms) AS incident
    FROM ({ORDER_TIMEOUT_RATE})
    WHERE timeout_rate >= 0.3
      AND window_end_ms >= (SELECT 1000 * (min(event_time) + 3600) FROM order_events)
      AND window_end_ms <= (SELECT 1000 * (max(event_time) - 900) FROM order_events)
)
SELECT min(window_end_ms) FILTER (alarms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
       (last_end_ms - first_end_ms) // 300000 + 1 AS window_count,
       max(timeout_rate) FILTER (alarms) AS peak_timeout_rate
FROM raised
GROUP BY incident
HAVING bool_or(alarms)
"""

UNMATCHED_PAYMENTS = f"""
WITH attempts AS (
    SELECT *, count(*) FILTER (event_type = 'create') OVER life AS attempt,
           max(event_time) FILTER (event_type = 'create') OVER life AS created_time
    FROM ({VALID_EVENTS})
    WINDOW life AS (PARTITION BY order_id ORDER BY event_time, seq)
    QUALIFY event_type = 'pay'
)
SELECT seq, order_id, event_time AS paid_time, created_time,
       CASE WHEN attempt = 0 THEN 'no_create'
            WHEN row_number() OVER payments > 1 THEN 'paid_before'
            WHEN event_time - created_time >= 900 THEN 'too_late'
            ELSE 'interrupted' END AS reason
FROM attempts
WINDOW payments AS (PARTITION BY order_id, attempt ORDER BY event_time, seq)
QUALIFY seq NOT IN (SELECT next_seq FROM ({ORDER_MATCH_AUDIT}) WHERE status = 'matched')
"""
