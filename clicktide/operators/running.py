"""Skew-tolerant running aggregates and lag/lead values per key.

``Window.partitionBy(key)`` sends all rows for a key to a single task. This module samples the data
to find hot keys that would fill a partition on their own, then range-partitions each into equally
sized splits. Window functions run within each split and are combined with one partial aggregate
from each of the other splits, as in a parallel prefix sum. Sampling only affects the split
boundaries; the results are always exact.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clicktide.functions.ranges import sorted_array_literal, with_range_index
from clicktide.session import get_shuffle_partitions

# Capping the split count bounds the sample size, the boundaries and the partial aggregates.
_MAX_SPLITS = 32_768
_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SPLIT = 20

_SPLIT_COLUMN = "_piece"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's preceding rows, or its following rows if ``ahead`` is set.

    If ``nearest`` is set, rows are compared by position to select the closest one that matches it.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False
    nearest: Column | None = None

    def over(
        self, value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        """Apply the aggregate as a window function.

        Lookahead reverses the sort order, because Spark evaluates an unbounded following frame in
        quadratic time and an unbounded preceding frame in linear time.
        """
        direction = F.desc if self.ahead else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the key's preceding rows (null if there are none)."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Build a running minimum over the key's preceding rows (null if there are none)."""
    return RunningAggregate(value, F.min, F.least)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over the key's following rows (null if there are none)."""
    return RunningAggregate(value, F.min, F.least, ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the key's preceding rows (null if there are none)."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def previous_value(value: Column) -> RunningAggregate:
    """Select the value from the key's previous row, or null."""
    return replace(max_before(value), nearest=F.lit(True))


def next_value(value: Column, among: Column | None = None) -> RunningAggregate:
    """Select the value from the key's next row (the next matching ``among``, if given), or null."""
    return replace(min_after(value), nearest=F.lit(True) if among is None else among)


@dataclass(frozen=True)
class KeyedOrder:
    """Rows ordered within each key, with hot keys range-partitioned into splits."""

    pieces: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> KeyedOrder:
        """Order each key's rows by ``order_cols``, ascending with nulls first.

        Eagerly runs two lightweight jobs: a count and a sample of the key and order columns. Rows
        that tie on all these columns share a split, so end ``order_cols`` with a unique column.
        """
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        sort_key = F.struct(key_hash.alias("_key"), *order_cols)
        boundaries = _find_hot_key_boundaries(rows, sort_key)
        if not boundaries:
            return cls(
                rows.withColumn(_SPLIT_COLUMN, F.lit(0)),
                tuple(keys),
                tuple(order_cols),
                None,
            )
        hot_keys = sorted_array_literal(
            list({bound["_key"] for bound in boundaries}), LongType()
        )
        is_hot = F.array_contains(hot_keys, key_hash)
        split_rows = with_range_index(
            rows, _SPLIT_COLUMN, F.when(is_hot, sort_key), boundaries
        )
        return cls(split_rows, tuple(keys), tuple(order_cols), is_hot)

    @property
    def rows(self) -> DataFrame:
        return self.pieces.drop(_SPLIT_COLUMN)

    def with_running(self, **aggs: RunningAggregate) -> KeyedOrder:
        """Add running aggregate columns that share a single shuffle of the rows.

        When there are hot keys, this and the other ``with_`` methods read their input twice, so
        each chained call doubles the plan size. Request all aggregates in a single call.
        """
        split_keys = [*self.keys, _SPLIT_COLUMN]
        inputs = {name: self._input(agg) for name, agg in aggs.items()}
        rows = self.pieces.withColumns(
            {
                name: aggs[name].over(value, split_keys, self.order)
                for name, value in inputs.items()
            }
        )
        if self.is_hot is not None:
            rows = self._stitch(rows, *self._beyond_each_piece(aggs, inputs))

        def finalize(name: str, agg: RunningAggregate) -> Column:
            value = F.col(name)
            if self.is_hot is not None:
                value = agg.combine(value, F.col("_beyond")[name])
            return value if agg.nearest is None else value["_value"]

        rows = rows.withColumns(
            {name: finalize(name, agg) for name, agg in aggs.items()}
        )
        return replace(self, pieces=rows.drop("_beyond"))

    def with_previous(self, name: str, num_rows: int, *fields: Column) -> DataFrame:
        """Add an array column of the key's ``num_rows`` preceding rows, nearest first.

        Each element holds the order columns and the named ``fields``, or is null if there is no row
        at that offset.
        """
        entry = F.struct(*self.order, *fields)
        window = self._piece_window.orderBy(*self.order)
        lags = range(1, num_rows + 1)
        rows = self.pieces.withColumn(
            name, F.array(*(F.lag(entry, n).over(window) for n in lags))
        )
        if self.is_hot is None:
            return rows.drop(_SPLIT_COLUMN)
        reverse_row_num = F.row_number().over(
            self._piece_window.orderBy(*map(F.desc, self.order))
        )
        split_tails = (
            self.pieces.filter(self.is_hot)
            .withColumn("_from_end", reverse_row_num)
            .filter(F.col("_from_end") <= num_rows)
            .groupBy(*self.keys, _SPLIT_COLUMN)
            .agg(F.collect_list(entry).alias("_tail"))
        )
        preceding = F.flatten(
            F.collect_list("_tail").over(self._key_window.rowsBetween(-num_rows, -1))
        )
        rows = rows.withColumn("_number", F.row_number().over(window))
        rows = self._stitch(
            rows, split_tails, F.slice(F.sort_array(preceding, asc=False), 1, num_rows)
        )
        row_num = F.col("_number")
        filled = (
            F.coalesce(F.get(name, n - 1), F.get("_beyond", n - row_num)) for n in lags
        )
        return rows.withColumn(name, F.array(*filled)).drop(
            _SPLIT_COLUMN, "_number", "_beyond"
        )

    def with_segment(
        self,
        name: str,
        value: Column,
        is_same_segment: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Label each row with a struct of the order columns of its segment's first row.

        A row continues the previous row's segment if ``is_same_segment(previous, current)`` is true
        for their values.
        """
        sort_key = F.struct(*self.order)
        window = self._piece_window.orderBy(*self.order)
        is_first = F.row_number().over(window) == 1

        def starts_segment(previous: Column, current: Column) -> Column:
            return ~is_same_segment(previous, current).eqNullSafe(True)

        is_start = starts_segment(F.lag(value).over(window), value)
        if self.is_hot is not None:
            is_start &= ~(self.is_hot & is_first)
        marked = self.pieces.withColumn(name, F.when(is_start, sort_key))
        running_frame = window.rowsBetween(Window.unboundedPreceding, 0)
        rows = marked.withColumn(name, F.max(name).over(running_frame))
        if self.is_hot is None:
            return rows.drop(_SPLIT_COLUMN)
        entry = F.struct(sort_key.alias("position"), value.alias("value"))
        summaries = (
            marked.filter(self.is_hot)
            .groupBy(*self.keys, _SPLIT_COLUMN)
            .agg(
                F.min(entry).alias("head"),
                F.max(entry).alias("tail"),
                F.max(name).alias("inner"),
            )
        )
        head_is_start = starts_segment(
            F.lag("tail.value").over(self._key_window), F.col("head.value")
        )
        summaries = summaries.withColumn(
            "at_head", F.when(head_is_start, F.col("head.position"))
        )
        preceding_frame = self._key_window.rowsBetween(Window.unboundedPreceding, -1)
        segment_start = F.coalesce(
            "at_head", F.max(F.coalesce("inner", "at_head")).over(preceding_frame)
        )
        rows = self._stitch(rows, summaries, segment_start)
        return rows.withColumn(name, F.coalesce(name, "_beyond")).drop(
            _SPLIT_COLUMN, "_beyond"
        )

    @property
    def _piece_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SPLIT_COLUMN)

    @property
    def _key_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SPLIT_COLUMN)

    def _stitch(
        self, rows: DataFrame, summaries: DataFrame, carry: Column
    ) -> DataFrame:
        """Join each hot-key split's ``carry`` value onto its rows as ``_beyond``."""
        join_key = F.struct(*self.keys, _SPLIT_COLUMN)
        # There is one row per hot-key split, so _MAX_SPLITS bounds the size of this broadcast.
        lookup = F.broadcast(
            summaries.select(join_key.alias("_of"), carry.alias("_beyond"))
        )
        return rows.join(lookup, join_key == F.col("_of"), "left").drop("_of")

    def _input(self, agg: RunningAggregate) -> Column:
        if agg.nearest is None:
            return agg.value
        return F.when(agg.nearest, F.struct(*self.order, agg.value.alias("_value")))

    def _beyond_each_piece(
        self, aggs: dict[str, RunningAggregate], inputs: dict[str, Column]
    ) -> tuple[DataFrame, Column]:
        """Return partial aggregates per hot-key split and a struct expression that merges them.

        The expression aggregates over the preceding splits, or the following ones for lookahead.
        """
        partials = (
            self.pieces.filter(self.is_hot)
            .groupBy(*self.keys, _SPLIT_COLUMN)
            .agg(
                *(
                    aggs[name].aggregate(value).alias(name)
                    for name, value in inputs.items()
                )
            )
        )
        carry_exprs = (
            agg.over(F.col(name), self.keys, [_SPLIT_COLUMN]).alias(name)
            for name, agg in aggs.items()
        )
        return partials, F.struct(*carry_exprs)


def _find_hot_key_boundaries(rows: DataFrame, sort_key: Column) -> list[dict]:
    """Sample evenly spaced split boundaries for keys large enough to fill a shuffle partition."""
    row_count = rows.count()
    target_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    num_splits = min(target_splits, row_count // _SAMPLES_PER_SPLIT, _MAX_SPLITS)
    if num_splits < _SPLITS_PER_PARTITION:
        return []
    sample = rows.sample(num_splits * _SAMPLES_PER_SPLIT / row_count, seed=0)
    sorted_sample = F.sort_array(F.collect_list(sort_key))
    quantiles = F.filter(
        sorted_sample, lambda _, index: index % _SAMPLES_PER_SPLIT == 0
    )
    boundaries = json.loads(sample.select(F.to_json(quantiles)).first()[0])
    counts_by_key = Counter(bound["_key"] for bound in boundaries)
    return [
        bound
        for bound in boundaries
        if counts_by_key[bound["_key"]] >= _SPLITS_PER_PARTITION
    ]
