"""Reference shopper queries in DuckDB SQL, used by the tests to validate the Spark jobs."""

ITEMS_BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers FROM behavior_events
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id
)
SELECT a.item_id,
       row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS rank,
       b.item_id AS partner_id, count(*) AS shared_buyers, count(*) / a.buyers AS confidence,
       count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers
HAVING count(*) >= 2
QUALIFY rank <= 3
"""

USER_RETENTION_COHORTS = """
WITH dated AS (
    SELECT user_id, behavior, DATE '1970-01-01' + (event_time // 86400)::INT AS day,
           min(day) OVER (PARTITION BY user_id) AS cohort_date
    FROM behavior_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL)
SELECT cohort_date, day - cohort_date AS day_offset, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buying_users,
       active_users / cohort_users AS retention_rate
FROM dated JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, day, cohort_users
"""
