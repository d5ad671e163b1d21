"""Strict parsers for string columns. Malformed values return null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"

# Access log timestamp, for example 17/05/2015:10:05:03. Zero padding is optional.
_LOG_TIME = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_LOG_TIME_FORMAT = "d/M/yyyy:H:m:s"


def parse_strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Unlike a plain cast, this rejects whitespace."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_log_time(text: Column) -> Column:
    """Parse an access log timestamp as UTC into epoch seconds. Invalid dates return null."""
    utc_time = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(f"{_LOG_TIME_FORMAT}X")
    )
    return F.when(text.rlike(_LOG_TIME), F.unix_seconds(utc_time))


def extract_url_path(url: Column) -> Column:
    """Strip the query string from a URL."""
    return F.substring_index(url, "?", 1)
