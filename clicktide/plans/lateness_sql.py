"""DuckDB reference queries used by the tests to verify the late data jobs."""

from clicktide.plans.orders_sql import MATCH_AUDIT_SELECT, ORDER_MATCH_AUDIT

PRIOR_ARRIVALS_WINDOW = "ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

HOT_ITEMS_AS_ARRIVED = f"""
WITH clocked AS (SELECT *, max(event_time) OVER ({PRIOR_ARRIVALS_WINDOW}) AS clock FROM behavior_events),
counts AS (
    SELECT (event_time // 300 + step) * 300000 AS window_end_ms, item_id, count(*) AS view_count
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM clocked)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
      AND (clock IS NULL OR clock * 1000 < window_end_ms)
    GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank,
       item_id, view_count
FROM counts
QUALIFY rank <= 3
"""

REQUEST_WINDOWS_ON_ARRIVAL = f"""
WITH clocked AS (SELECT *, max(event_ms) OVER ({PRIOR_ARRIVALS_WINDOW}) AS clock FROM access_events)
SELECT *, (event_ms // 5000 + step) * 5000 AS window_end_ms,
       coalesce(clock >= window_end_ms + 1000, false) AS is_closed
FROM (SELECT *, unnest(range(1, 13)) AS step FROM clocked)
WHERE url IS NOT NULL AND event_ms IS NOT NULL
"""

HOT_URLS_AS_ARRIVED = f"""
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, url) AS rank,
       url, count(*) AS request_count
FROM ({REQUEST_WINDOWS_ON_ARRIVAL})
WHERE NOT is_closed
GROUP BY window_end_ms, url
QUALIFY rank <= 5
"""

LATE_REQUESTS = f"""
SELECT seq, url, event_ms, clock - event_ms AS lag_ms, count(*) AS missed_windows
FROM ({REQUEST_WINDOWS_ON_ARRIVAL})
WHERE is_closed
GROUP BY ALL
"""

CONSECUTIVE_LOGIN_FAILS_AS_ARRIVED = """
WITH on_time AS (FROM login_events QUALIFY event_time = max(event_time) OVER (ORDER BY seq))
SELECT seq, user_id, ip, event_time, lag(seq) OVER account AS first_seq
FROM on_time
WHERE user_id IS NOT NULL
WINDOW account AS (PARTITION BY user_id ORDER BY event_time, seq)
QUALIFY event_type = 'fail' AND lag(event_type) OVER account = 'fail'
    AND event_time - lag(event_time) OVER account < 2
"""

ORDER_LATE_CORRECTIONS = f"""
WITH truth AS ({ORDER_MATCH_AUDIT}),
steps AS (
    FROM order_events
    QUALIFY event_time = max(event_time) OVER (ORDER BY seq) AND order_id IS NOT NULL
),
live AS ({MATCH_AUDIT_SELECT})
SELECT create_seq, truth.order_id, truth.created_time,
       coalesce(replace(live.status, 'matched', 'success'), 'dropped') AS live_status,
       replace(truth.status, 'matched', 'success') AS true_status
FROM truth LEFT JOIN live USING (create_seq)
WHERE live_status <> true_status
"""
