"""Reference DuckDB SQL for line parsing, used by the tests to validate the Spark jobs."""

PARSED_BEHAVIORS = """
WITH split AS (
    SELECT line, string_split(line, ',') AS fields,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), f, NULL) FOR f IN fields] AS numbers
    FROM behavior_lines
)
SELECT line, try_cast(numbers[1] AS BIGINT) AS user_id, try_cast(numbers[2] AS BIGINT) AS item_id,
       try_cast(numbers[3] AS INT) AS category_id, fields[4] AS behavior,
       try_cast(numbers[5] AS BIGINT) AS event_time,
       CASE WHEN len(fields) < 5 THEN 'fields'
            WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'number'
            WHEN coalesce(event_time, -1) NOT BETWEEN 0 AND 4102444799 THEN 'time' END AS reason
FROM split
"""

PARSED_REQUESTS = r"""
WITH split AS (
    SELECT line, string_split(rtrim(line, ' '), ' ') AS tokens,
           if(regexp_full_match(tokens[4], '\d\d?/\d\d?/\d{4}:([01]?\d|2[0-3])(:[0-5]?\d){2}'),
              try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S'), NULL) AS logged
    FROM access_lines
)
SELECT line, tokens[1] AS ip, tokens[2] AS user_id, epoch_ms(logged) AS event_ms,
       tokens[6] AS method, tokens[7] AS url, logged::DATE AS event_date,
       CASE WHEN len(tokens) < 7 THEN 'fields'
            WHEN coalesce(year(logged), 0) NOT BETWEEN 1970 AND 2099 THEN 'time' END AS reason
FROM split
"""

BEHAVIOR_RECORDS = f"""
SELECT user_id, item_id, category_id, behavior, event_time,
       DATE '1970-01-01' + (event_time // 86400)::INT AS event_date
FROM ({PARSED_BEHAVIORS})
WHERE reason IS NULL
"""

REQUEST_RECORDS = f"""
SELECT ip, user_id, event_ms, method, url, event_date FROM ({PARSED_REQUESTS}) WHERE reason IS NULL
"""

PARSED_LINES = f"""
SELECT 'behavior_lines' AS feed, line, reason, try(event_time * 1000) AS millis,
       item_id::TEXT AS subject
FROM ({PARSED_BEHAVIORS})
UNION ALL
SELECT 'access_lines', line, reason, event_ms, url FROM ({PARSED_REQUESTS})
"""

REJECTED_LINES = f"""
SELECT feed, line, reason, count(*) AS copies
FROM ({PARSED_LINES})
WHERE reason IS NOT NULL
GROUP BY ALL
"""
