"""Reference URL queries in DuckDB SQL, used by the tests to validate the Spark jobs."""

REQUESTS = "SELECT * FROM access_events WHERE url IS NOT NULL AND event_ms IS NOT NULL"

WINDOWED_REQUESTS = f"""
SELECT *, (event_ms // 5000 + unnest(range(1, 13))) * 5000 AS window_end_ms FROM ({REQUESTS})
"""

URL_WINDOW_COUNTS = f"""
SELECT window_end_ms, url, count(*) AS request_count FROM ({WINDOWED_REQUESTS}) GROUP BY ALL
"""

URL_MINUTE_COUNTS = f"""
SELECT (event_ms // 60000 + 1) * 60000 AS window_end_ms, url, count(*) AS request_count
FROM ({REQUESTS})
GROUP BY ALL
"""

HOT_URLS = f"""
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY request_count DESC, url) AS rank,
       url, request_count
FROM ({URL_WINDOW_COUNTS})
QUALIFY rank <= 5
"""

HOT_PATHS_BY_CLIENTS = f"""
WITH counts AS (
    SELECT window_end_ms, split_part(url, '?', 1) AS path, count(DISTINCT ip) AS client_count
    FROM ({WINDOWED_REQUESTS})
    WHERE ip IS NOT NULL
    GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY client_count DESC, path) AS rank,
       path, client_count
FROM counts
QUALIFY rank <= 5
"""

URL_TRAFFIC_SPIKES = f"""
WITH minutes AS ({URL_MINUTE_COUNTS})
SELECT now.*, coalesce(sum(earlier.request_count), 0)::BIGINT AS previous_count
FROM minutes AS now LEFT JOIN minutes AS earlier
  ON earlier.url = now.url AND now.window_end_ms - earlier.window_end_ms BETWEEN 60000 AND 600000
WHERE now.request_count >= 5
GROUP BY ALL
HAVING 2 * now.request_count >= previous_count
"""

PAGE_TRANSITIONS = f"""
WITH steps AS (
    SELECT split_part(lag(url) OVER visit, '?', 1) AS source, split_part(url, '?', 1) AS target,
           event_ms - lag(event_ms) OVER visit AS pause
    FROM ({REQUESTS})
    WHERE ip IS NOT NULL
    WINDOW visit AS (PARTITION BY ip ORDER BY event_ms, seq)
)
SELECT source, target, count(*) AS weight
FROM steps
WHERE pause <= 1800000 AND source <> target
GROUP BY ALL
"""
