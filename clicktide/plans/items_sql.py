"""Reference DuckDB SQL for the item queries, used by the tests to validate the Spark jobs."""

VIEWS = """
SELECT * FROM behavior_events
WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
"""

ITEM_WINDOW_COUNTS = f"""
SELECT (event_time // 300 + step) * 300000 AS window_end_ms, item_id, count(*) AS view_count
FROM (SELECT *, unnest(range(1, 13)) AS step FROM ({VIEWS}))
GROUP BY ALL
"""

HOT_ITEMS = f"""
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank,
       item_id, view_count
FROM ({ITEM_WINDOW_COUNTS})
QUALIFY rank <= 3
"""

HOT_ITEMS_TRAILING_DAY = f"""
WITH counts AS (
    SELECT (event_time // 300 + step) * 300000 AS window_end_ms, item_id, count(*) AS view_count
    FROM (SELECT *, unnest(range(1, 289)) AS step FROM ({VIEWS}))
    GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank,
       item_id, view_count
FROM counts
QUALIFY rank <= 10
"""

HOT_ITEMS_PER_CATEGORY = f"""
WITH counts AS (
    SELECT DATE '1970-01-01' + (event_time // 86400)::INT AS event_date, category_id, item_id,
           count(*) AS view_count
    FROM ({VIEWS})
    WHERE category_id IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, category_id,
       row_number() OVER (board ORDER BY view_count DESC, item_id) AS rank,
       item_id, view_count, (sum(view_count) OVER board)::BIGINT AS category_views
FROM counts
WINDOW board AS (PARTITION BY event_date, category_id)
QUALIFY rank <= 3
"""

HOT_ITEM_RANK_CHANGES = f"""
WITH boards AS ({HOT_ITEMS}),
earlier AS (
    SELECT window_end_ms + 300000 AS window_end_ms, item_id, rank AS previous_rank FROM boards
)
SELECT window_end_ms, item_id, previous_rank, rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' ELSE 'down' END AS movement
FROM boards FULL JOIN earlier USING (window_end_ms, item_id)
WHERE rank IS DISTINCT FROM previous_rank
"""

HOT_ITEM_STREAKS = f"""
WITH boards AS ({HOT_ITEMS}),
entries AS (
    SELECT item_id, window_end_ms AS first_end_ms FROM boards AS now
    WHERE NOT EXISTS (
        FROM boards WHERE item_id = now.item_id AND window_end_ms = now.window_end_ms - 300000
    )
)
SELECT boards.item_id, first_end_ms, max(window_end_ms) AS last_end_ms, count(*) AS window_count,
       min(rank) AS best_rank, max(view_count) AS peak_views
FROM boards ASOF JOIN entries ON boards.item_id = entries.item_id AND window_end_ms >= first_end_ms
GROUP BY ALL
"""

RISING_ITEMS = f"""
WITH counts AS ({ITEM_WINDOW_COUNTS}),
gains AS (
    SELECT now.*, coalesce(earlier.view_count, 0) AS previous_count,
           now.view_count - previous_count AS gain
    FROM counts AS now LEFT JOIN counts AS earlier
      ON earlier.item_id = now.item_id AND earlier.window_end_ms = now.window_end_ms - 3600000
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id) AS rank,
       item_id, view_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 3
"""

HOT_ITEM_CONVERSION = f"""
SELECT window_end_ms, rank, item_id, view_count,
       count(DISTINCT user_id) FILTER (behavior = 'pv') AS viewers,
       count(*) FILTER (behavior = 'cart') AS cart_count,
       count(*) FILTER (behavior = 'buy') AS buy_count,
       buy_count / view_count AS buy_rate
FROM ({HOT_ITEMS}) JOIN behavior_events USING (item_id)
WHERE event_time * 1000 >= window_end_ms - 3600000 AND event_time * 1000 < window_end_ms
GROUP BY window_end_ms, rank, item_id, view_count
"""

PURCHASE_FUNNEL = f"""
WITH viewed AS (
    SELECT user_id, item_id, min(event_time) AS view_time
    FROM ({VIEWS}) WHERE user_id IS NOT NULL GROUP BY ALL
),
carted AS (
    SELECT user_id, item_id, min(event_time) AS cart_time
    FROM viewed JOIN behavior_events USING (user_id, item_id)
    WHERE behavior = 'cart' AND event_time >= view_time GROUP BY ALL
),
bought AS (
    SELECT user_id, item_id, min(event_time) AS buy_time
    FROM carted JOIN behavior_events USING (user_id, item_id)
    WHERE behavior = 'buy' AND event_time >= cart_time GROUP BY ALL
)
SELECT DATE '1970-01-01' + (view_time // 86400)::INT AS event_date, count(*) AS viewed_pairs,
       count(cart_time) AS carted_pairs, count(buy_time) AS bought_pairs
FROM viewed LEFT JOIN carted USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id)
GROUP BY ALL
"""
