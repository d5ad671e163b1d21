"""DuckDB reference queries that the tests use to verify the final output of streaming jobs.

A job with a batch equivalent reuses that job's query from ``clicktide.plans``.
"""

from clicktide.plans.ingest_sql import PARSED_LINES
from clicktide.plans.logins_sql import ALERTS
from clicktide.plans.orders_sql import ORDER_MATCH_AUDIT, VALID_EVENTS

LINES_BY_HOUR = f"""
SELECT feed,
       CASE WHEN reason IS NULL THEN strftime(make_timestamp(millis * 1000), '%Y-%m-%d %H')
            ELSE 'rejected' END AS bucket,
       count(*) AS line_count, count(DISTINCT subject) FILTER (reason IS NULL) AS key_count
FROM ({PARSED_LINES})
GROUP BY ALL
"""

DISTINCT_BEHAVIORS = """
SELECT DISTINCT user_id, item_id, category_id, behavior, event_time
FROM behavior_events
WHERE event_time IS NOT NULL
"""

USER_SESSIONS = """
WITH pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM behavior_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_time) AS n
    FROM pauses
)
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS view_count,
       count(*) FILTER (behavior = 'buy') AS buy_count
FROM numbered
GROUP BY user_id, n
"""

CART_TIMEOUTS = """
SELECT DISTINCT user_id, item_id, event_time AS cart_time, event_time + 900 AS timeout_time
FROM behavior_events AS cart
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      FROM behavior_events
      WHERE behavior = 'buy' AND user_id = cart.user_id AND item_id = cart.item_id
        AND event_time - cart.event_time BETWEEN 0 AND 899
  )
"""

SUCCESS_AFTER_FAILURES = """
SELECT seq, user_id, ip, event_time, lag(seq, 2) OVER account AS first_seq,
       lag(event_time, 2) OVER account AS first_time
FROM login_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW account AS (PARTITION BY user_id ORDER BY event_time, seq)
QUALIFY lag(event_type, 2) OVER account = 'fail' AND lag(event_type) OVER account = 'fail'
    AND event_type = 'success' AND event_time - first_time < 10
"""

TOP_ALERT_IPS = f"""
WITH counts AS (
    SELECT (event_time // 300 + step) * 300000 AS window_end_ms, ip, count(*) AS alert_count
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM ({ALERTS}))
    WHERE ip IS NOT NULL
    GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY alert_count DESC, ip) AS rank,
       ip, alert_count
FROM counts
QUALIFY rank <= 5
"""

BUYS_AFTER_LOGIN_ALERT = f"""
WITH purchases AS (
    SELECT DISTINCT user_id, item_id, event_time AS buy_time
    FROM behavior_events
    WHERE behavior = 'buy' AND item_id IS NOT NULL
)
SELECT purchases.*, count(*) AS alert_count, max(event_time) AS last_alert_time
FROM purchases JOIN ({ALERTS}) USING (user_id)
WHERE buy_time - event_time BETWEEN 0 AND 86399
GROUP BY ALL
"""

ORDER_STATUS = f"""
WITH latest AS (
    SELECT order_id, count(*) OVER life AS event_count, event_type AS last_type,
           event_time AS last_time
    FROM ({VALID_EVENTS})
    WINDOW life AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (life ORDER BY event_time DESC, seq DESC) = 1
),
verdicts AS (
    SELECT order_id, last(status ORDER BY created_time, create_seq) AS verdict
    FROM ({ORDER_MATCH_AUDIT})
    GROUP BY ALL
)
SELECT latest.*, coalesce(replace(verdict, 'matched', 'success'), 'no_create') AS status
FROM latest LEFT JOIN verdicts USING (order_id)
"""
