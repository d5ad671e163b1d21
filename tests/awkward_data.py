"""A small synthetic data set covering the edge cases found in real feeds.

One hot key holds half of the rows, and a sixth are duplicates of one record. Timestamps cluster
around the jobs' time thresholds, repeat, arrive out of order, and include the epoch and a daylight
saving transition. Any column except ``seq`` can be null, some strings differ only in case or
Unicode normalization form, and the files are unsorted.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from clicktide.sources.feeds import (
    ACCOUNT_REVIEWS,
    BEHAVIORS,
    LOGINS,
    ORDERS,
    REQUESTS,
    Feed,
)
from tests.support import write_feed

_START = int(datetime(2025, 3, 8, 23, 50, tzinfo=timezone.utc).timestamp())
_TIME_GAPS_SECONDS = (
    [0] * 40 + [1] * 30 + [2] * 8 + [5, 9, 10, 60, 300] * 2 + [899, 900, 1800, 1801]
)
_IDS = [-1, 0, 2, 3, 5, 10, 15, 2**31, 2**40, 2**63 - 1]
_NON_ASCII = ["\u00e9", "e\u0301", "\uffff", "\U0001f600"]
_ADDRESSES = [
    "",
    "-",
    "unknown",
    "::1",
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.3",
    *_NON_ASCII,
]
_URLS = ["/a", "/A", "/a/", "/a?x=1", "/a?x=1?y", "?", "/%s", *_NON_ASCII]

# Deliberately malformed and edge-case lines.
BEHAVIOR_EDGE_CASES = [
    "",
    ",,,,",
    "user_id,item_id,category_id,behavior,ts",
    f"1;2;3;pv;{_START}",
    "1,2,3,pv",
    "1,2,3,pv,",
    f" 1,2,3,pv,{_START}",
    f'"1",2,3,pv,{_START}',
    f"1.0,2,3,pv,{_START}",
    f"\u0661,2,3,pv,{_START}",
    f"\ufeff1,2,3,pv,{_START}",
    f"1,{2**63},3,pv,{_START}",
    f"1,2,{2**31},pv,{_START}",
    "1,2,3,pv,-1",
    "1,2,3,pv,4102444800",
    f"1,2,3,pv,{2**63 - 1}",
    f"1,2,3,pv,{_START}\u2028",
    f"+1,-0002,{-(2**31)},pv,+{_START},extra,fields",
    f'1,2,3,"pv",{_START}',
    f"1,2,3,,{_START}",
    "1,2,3,pv,-0",
    "1,2,3,pv,4102444799",
]
ACCESS_EDGE_CASES = [
    "",
    "       ",
    "cut short",
    "1.1.1.1\t-\t-\t9/3/2025:0:0:0\t+0000\tGET\t/",
    " 1.1.1.1 - - 9/3/2025:0:0:0 +0000 GET /",
    "1.1.1.1 - - 9/3/2025:0:0:0 +0000 GET  ",
    "1.1.1.1 - - 29/02/2025:00:00:00 +0000 GET /",
    "1.1.1.1 - - 09/03/2025:24:00:00 +0000 GET /",
    "1.1.1.1 - - 09/03/2025:23:59:60 +0000 GET /",
    "1.1.1.1 - - 009/03/2025:00:00:00 +0000 GET /",
    "1.1.1.1 - - 09/Mar/2025:00:00:00 +0000 GET /",
    "1.1.1.1 - - 31/12/1969:23:59:59 +0000 GET /",
    "1.1.1.1 - - 01/01/2100:00:00:00 +0000 GET /",
    "1.1.1.1 - - 9/3/2025:2:30:0 +0800 GET /gap HTTP/1.1",
    "1.1.1.1 - - 9/3/2025:0:0:0 +0000 GET  /empty-url",
    "1.1.1.1 - - 9/3/2025:0:0:0 +0000 GET /trailing  ",
    "1.1.1.1 - - 29/2/2024:0:0:0 +0000 GET /leap",
    "1.1.1.1 - - 1/1/1970:0:0:0 +0000 GET /first",
    "1.1.1.1 - - 31/12/2099:23:59:59 +0000 GET /last",
]

_LINE_COLUMNS = {"seq": "bigint", "line": "string"}
_EVENTS = Feed(
    "events",
    {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
    },
)


class _RowGenerator:
    def __init__(self, rows: int) -> None:
        self.rows = rows
        self.random = random.Random(7)

    def pick(self, hot_value: object, other_values: Sequence[object]) -> object:
        return self.maybe(
            hot_value
            if self.random.random() < 0.5
            else self.random.choice(other_values)
        )

    def maybe(self, value: object) -> object:
        return None if self.random.random() < 0.03 else value

    def feed(
        self, make_record: Callable[[int], tuple], shared_seq: bool = False
    ) -> list[tuple]:
        """Generate ``(seq, *record)`` rows, calling ``make_record`` with epoch seconds."""
        current_time, rows = _START, []
        for seq in range(-30, 3 * self.rows - 30, 3):
            current_time += self.random.choice(_TIME_GAPS_SECONDS) + (
                86_400 if seq % 900 == 0 else 0
            )
            lateness = self.random.choice([0] * 20 + [1, 2, 70, 4000])
            rows.append(
                (seq, *make_record(0 if seq % 303 == 0 else current_time - lateness))
            )
        if rows:
            seq, *duplicate_fields = next(
                row for row in rows[self.rows // 2 :] if None not in row
            )
            unused_seqs = range(3 * self.rows, 3 * self.rows + self.rows // 5)
            rows += [
                (seq if shared_seq else new_seq, *duplicate_fields)
                for new_seq in unused_seqs
            ]
        self.random.shuffle(rows)
        return rows

    def behavior(self, epoch_seconds: int) -> tuple:
        action = self.pick("pv", ["pv", "cart", "cart", "buy", "fav", "PV", "pv ", ""])
        ids = self.pick(7, _IDS), self.pick(9, _IDS), self.pick(1, [2, 3, -4])
        return *ids, action, self.maybe(epoch_seconds)

    def request(self, epoch_seconds: int) -> tuple:
        millis = self.maybe(
            epoch_seconds * 1000 + self.random.choice([0, 0, 1, 500, 999])
        )
        method = self.pick("GET", ["POST", "get", "-"])
        return (
            self.pick("10.9.9.9", _ADDRESSES),
            "-",
            millis,
            method,
            self.pick("/", _URLS),
        )

    def login(self, epoch_seconds: int) -> tuple:
        event_type = self.pick(
            "fail", ["fail", "success", "success", "locked", "FAIL", ""]
        )
        return (
            self.pick(7, _IDS),
            self.pick("10.9.9.9", _ADDRESSES),
            event_type,
            self.maybe(epoch_seconds),
        )

    def order(self, epoch_seconds: int) -> tuple:
        event_type = self.pick("create", ["pay", "pay", "pay", "modify", "PAY", ""])
        return (
            self.pick(7, [*_IDS, *range(100, 200)]),
            event_type,
            self.maybe(epoch_seconds),
        )

    def event(self, epoch_seconds: int) -> tuple:
        timestamp = datetime(1970, 1, 1) + timedelta(
            0, epoch_seconds, self.random.choice([0, 0, 1, -1])
        )
        event_type = self.pick("error", ["signup", "signup", "purchase", "view"])
        return self.maybe(timestamp), self.pick(7, _IDS), event_type

    def behavior_line(self, epoch_seconds: int) -> tuple:
        line = ",".join(map(str, self.behavior(epoch_seconds)))
        return (self.random.choice([line] * 60 + BEHAVIOR_EDGE_CASES),)

    def access_line(self, epoch_seconds: int) -> tuple:
        timestamp = datetime.fromtimestamp(epoch_seconds, timezone.utc)
        line = f"10.0.0.1 - - {timestamp:%d/%m/%Y:%H:%M:%S} +0000 GET {self.pick('/', _URLS)}"
        return (self.random.choice([line] * 60 + ACCESS_EDGE_CASES),)


def write_edge_case_data(folder: Path, rows: int) -> None:
    """Write every feed with slightly more than ``rows`` rows."""
    generator = _RowGenerator(rows)
    write_feed(folder, BEHAVIORS, generator.feed(generator.behavior, shared_seq=True))
    write_feed(folder, REQUESTS, generator.feed(generator.request))
    write_feed(folder, LOGINS, generator.feed(generator.login))
    write_feed(folder, ORDERS, generator.feed(generator.order))
    write_feed(folder, _EVENTS, generator.feed(generator.event, shared_seq=True))
    write_feed(
        folder,
        Feed("behavior_lines", _LINE_COLUMNS),
        generator.feed(generator.behavior_line),
    )
    write_feed(
        folder,
        Feed("access_lines", _LINE_COLUMNS),
        generator.feed(generator.access_line),
    )
    reviewed_at = datetime(2025, 4, 1, tzinfo=timezone.utc)
    reviews = [
        (user_id, reviewed_at, generator.pick(False, [True, None]))
        for user_id in (_IDS * 2)[:rows]
    ]
    write_feed(folder, ACCOUNT_REVIEWS, reviews)
