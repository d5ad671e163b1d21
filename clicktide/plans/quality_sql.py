"""DuckDB reference queries used by the tests to verify the data quality jobs."""

FEED_ROWS = """
SELECT 'behavior_events' AS feed, seq, item_id IS NULL AS lacks_key, event_time * 1000 AS millis,
       behavior AS type_value, [user_id::TEXT, item_id::TEXT, category_id::TEXT] AS others
FROM behavior_events
UNION ALL
SELECT 'access_events', seq, url IS NULL, event_ms, method, [ip, user_id, url] FROM access_events
UNION ALL
SELECT 'login_events', seq, user_id IS NULL, event_time * 1000, event_type, [user_id::TEXT, ip]
FROM login_events
UNION ALL
SELECT 'order_events', seq, order_id IS NULL, event_time * 1000, event_type, [order_id::TEXT]
FROM order_events
"""

FEED_QUALITY_REPORT = f"""
SELECT feed, type_value, count(*) AS row_count, count(*) FILTER (lacks_key) AS null_key_rows,
       count(*) - count(millis) AS null_time_rows,
       count(*) - count(DISTINCT (millis, others)) AS repeated_rows
FROM ({FEED_ROWS})
GROUP BY ALL
"""

FEED_DISORDER_PROFILE = f"""
WITH lags AS (
    SELECT feed, greatest(max(millis) OVER earlier - millis, 0) AS lag_ms
    FROM ({FEED_ROWS})
    WHERE millis IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
feeds AS (
    SELECT unnest(['behavior_events', 'access_events', 'login_events', 'order_events']) AS feed
)
SELECT feed, delay_seconds, count(lag_ms) AS row_count,
       count(*) FILTER (lag_ms > delay_seconds * 1000) AS late_rows,
       coalesce(max(lag_ms), 0) AS max_lag_ms
FROM (SELECT feed, unnest([0, 1, 10, 60, 900, 3600])::BIGINT AS delay_seconds FROM feeds)
LEFT JOIN lags USING (feed)
GROUP BY ALL
"""
