"""Render top-N rankings as text reports, one per window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.windows import WINDOW_END, WINDOW_END_TIME

REPORT_SCHEMA = "window_end_ms bigint, report string"


@dataclass(frozen=True)
class ReportLayout:
    """Column names and display labels for a report."""

    key: str
    key_label: str
    count: str
    count_label: str


# Fixed strings in the published report format. The labels mean time, item ID, views and traffic.
_SEPARATOR_LINE = "====================================\n"
_TIME_LABEL = "时间: "
ITEM_LAYOUT = ReportLayout("item_id", "商品ID", "view_count", "浏览量")
URL_LAYOUT = ReportLayout("url", "URL", "request_count", "流量")


def render_reports(ranked: DataFrame, layout: ReportLayout) -> DataFrame:
    """Format ranked rows as one ``report`` string per window.

    Each group holds a single window's top N rows, so the collected list is bounded by N.
    """

    def format_line(entry: Column) -> Column:
        return F.concat(
            F.lit("No"),
            entry["rank"].cast("string"),
            F.lit(f":  {layout.key_label}="),
            entry[layout.key].cast("string"),
            F.lit(f"  {layout.count_label}="),
            entry[layout.count].cast("string"),
            F.lit("\n"),
        )

    entries = F.sort_array(F.collect_list(F.struct("rank", layout.key, layout.count)))
    report = F.concat(
        F.lit(_SEPARATOR_LINE + _TIME_LABEL),
        WINDOW_END_TIME.text,
        F.when(F.col(WINDOW_END) % 1000 == 0, ".0\n").otherwise("\n"),
        F.array_join(F.transform(entries, format_line), ""),
        F.lit(_SEPARATOR_LINE + "\n"),
    )
    return ranked.groupBy(WINDOW_END).agg(report.alias("report"))
