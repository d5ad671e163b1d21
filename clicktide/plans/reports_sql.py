"""DuckDB reference queries used by the tests to verify the report jobs."""

from clicktide.plans.ingest_sql import BEHAVIOR_RECORDS, REQUEST_RECORDS
from clicktide.plans.items_sql import HOT_ITEMS
from clicktide.plans.urls_sql import HOT_URLS

REPORT_SELECT = """
SELECT window_end_ms,
       concat_ws(chr(10), repeat('=', 36),
                 '时间: ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S.0'),
                 string_agg(place, chr(10) ORDER BY rank), repeat('=', 36), '', '') AS report
FROM places
GROUP BY window_end_ms
"""

HOT_ITEMS_REPORT = f"""
WITH behavior_events AS ({BEHAVIOR_RECORDS}),
places AS (
    SELECT *, printf('No%d:  商品ID=%d  浏览量=%d', rank, item_id, view_count) AS place
    FROM ({HOT_ITEMS})
)
{REPORT_SELECT}
"""

HOT_URLS_REPORT = f"""
WITH access_events AS ({REQUEST_RECORDS}),
places AS (
    SELECT *, printf('No%d:  URL=%s  流量=%d', rank, url, request_count) AS place FROM ({HOT_URLS})
)
{REPORT_SELECT}
"""

DATED_HOT_URLS_FROM_LOG = f"""
WITH access_events AS ({REQUEST_RECORDS})
SELECT make_timestamp(window_end_ms * 1000)::DATE AS end_date, * FROM ({HOT_URLS})
"""
