"""DuckDB reference queries used by the tests to verify the login jobs."""

ORDERED_LOGINS = """
SELECT *, lag(seq) OVER account AS first_seq, lag(event_time) OVER account AS first_time,
       coalesce(event_type = 'fail' AND lag(event_type) OVER account = 'fail'
                AND event_time - first_time < 2, false) AS is_alert
FROM login_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW account AS (PARTITION BY user_id ORDER BY event_time, seq)
"""

ALERTS = f"SELECT * FROM ({ORDERED_LOGINS}) WHERE is_alert"

CONSECUTIVE_LOGIN_FAILS = f"""
SELECT seq, user_id, ip, event_type, event_time, first_time FROM ({ALERTS})
"""

LOGIN_ALERT_TABLE = f"SELECT seq, user_id, ip, event_time, first_seq FROM ({ALERTS})"

LOGIN_FAIL_BURSTS = """
WITH deadlines AS (SELECT DISTINCT user_id, event_time + 2 AS deadline FROM login_events)
SELECT failure.*, count(*) OVER burst AS fail_count
FROM login_events AS failure ASOF JOIN deadlines
  ON failure.user_id = deadlines.user_id AND event_time <= deadline
WHERE event_type = 'fail'
WINDOW burst AS (PARTITION BY failure.user_id, deadline)
QUALIFY fail_count >= 2 AND row_number() OVER (burst ORDER BY event_time, seq) = 1
"""

LOGIN_FAIL_WHOLE_INPUT = """
SELECT user_id, seq, ip, event_type, event_time, count(*) OVER account AS fail_count
FROM login_events
WHERE event_type = 'fail' AND user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW account AS (PARTITION BY user_id)
QUALIFY fail_count >= 2 AND row_number() OVER (account ORDER BY event_time, seq) = 1
"""

LOGIN_FAIL_RUNS = f"""
WITH numbered AS (
    SELECT *, sum((NOT is_alert)::INT) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS run
    FROM ({ORDERED_LOGINS})
)
SELECT min(seq) FILTER (NOT is_alert) AS first_seq, user_id, min(event_time) AS start_time,
       max(event_time) AS end_time, count(*) AS fail_count, count(DISTINCT ip) AS ip_count
FROM numbered
GROUP BY user_id, run
HAVING count(*) >= 2
"""

IP_FAIL_BURSTS = """
WITH deadlines AS (SELECT DISTINCT ip, event_time + 2 AS deadline_time FROM login_events)
SELECT failure.ip, deadline_time, min(event_time) AS first_time, count(*) AS fail_count,
       count(DISTINCT user_id) AS user_count
FROM login_events AS failure ASOF JOIN deadlines
  ON failure.ip = deadlines.ip AND event_time <= deadline_time
WHERE event_type = 'fail'
GROUP BY ALL
HAVING user_count >= 2
"""

LOGIN_DETECTOR_COMPARISON = f"""
WITH bursts AS (SELECT user_id, count(*) AS n FROM ({LOGIN_FAIL_BURSTS}) GROUP BY ALL),
pairs AS (SELECT user_id, count(*) AS n FROM ({ALERTS}) GROUP BY ALL)
SELECT user_id, coalesce(bursts.n, 0) AS burst_alerts, coalesce(pairs.n, 0) AS pair_alerts,
       CASE WHEN pairs.n IS NULL THEN 'burst' WHEN bursts.n IS NULL THEN 'pair'
            ELSE 'both' END AS caught_by
FROM bursts FULL JOIN pairs USING (user_id)
"""

LOGIN_ALERTS_THROTTLED = f"""
WITH RECURSIVE alerts AS MATERIALIZED ({ALERTS}),
notified AS (
    SELECT user_id, min(event_time) AS since FROM alerts GROUP BY user_id
    UNION ALL
    SELECT user_id, min(event_time) FROM notified JOIN alerts USING (user_id)
    WHERE event_time >= since + 900
    GROUP BY user_id
)
SELECT seq, user_id, ip, event_time, count(*) OVER pause AS alert_count
FROM notified JOIN alerts USING (user_id)
WHERE event_time >= since AND event_time < since + 900
WINDOW pause AS (PARTITION BY user_id, since)
QUALIFY row_number() OVER (pause ORDER BY event_time, seq) = 1
"""

ALERT_IP_WEB_ACTIVITY = f"""
WITH suspects AS (
    SELECT ip, count(*) AS alert_count, count(DISTINCT user_id) AS user_count
    FROM ({ALERTS}) WHERE ip IS NOT NULL GROUP BY ALL
),
visits AS (SELECT ip, url, count(*) AS n FROM access_events WHERE url IS NOT NULL GROUP BY ALL)
SELECT suspects.*, coalesce(sum(n), 0)::BIGINT AS request_count, count(url) AS url_count,
       first(url ORDER BY n DESC, url) AS top_url
FROM suspects LEFT JOIN visits USING (ip)
GROUP BY ALL
"""
