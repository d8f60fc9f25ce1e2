"""Exact ranks and running totals that never move an entire table, group or set of ties into one task.

Rows are range-partitioned and numbered within each partition. One summary row per partition
then provides the offsets for later partitions. The number of range partitions is at most the
number of shuffle partitions, which bounds everything that is collected or broadcast here.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from erario.functions.columns import all_of, all_not_null
from erario.session import materialize, create_small_dataframe

# Maps column names, in order of sort precedence, to a sort direction such as ``F.desc``.
Ordering = Mapping[str, Callable[[str], Column]]

_PARTITION_ID = "_slice"


class _RankState(NamedTuple):
    """State at a partition boundary: the last group and sort key, the group's row count so far and the key's rank."""

    group: tuple
    key: tuple
    size: int
    rank: int


def with_rank(
    df: DataFrame, name: str, order_by: Ordering, within: Sequence[str] = ()
) -> DataFrame:
    """Add SQL's ``RANK() OVER (PARTITION BY within ORDER BY order_by)`` as a bigint column.

    Ties share a rank and leave a gap; with a unique ordering this is equivalent to ``ROW_NUMBER()``.
    """
    sort_columns = _sort_columns(order_by)
    local_window = Window.partitionBy(_PARTITION_ID, *within).orderBy(*sort_columns)
    tie_salt = F.xxhash64(*df.columns)
    ranked = materialize(
        _range_partition(
            df, [*map(F.asc, within), *sort_columns, tie_salt]
        ).withColumns(
            {
                name: F.rank().over(local_window).cast("long"),
                "_row": F.row_number().over(local_window),
            }
        )
    )
    last_rows = sorted(
        ranked.groupBy(_PARTITION_ID)
        .agg(F.max(F.struct(*within, "_row", name, *order_by)))
        .collect()
    )
    if len(last_rows) <= 1:
        return ranked.drop(_PARTITION_ID, "_row")

    offset_rows, state = [], None
    for partition_id, last_row in last_rows:
        if state:
            offset_rows.append(
                (partition_id, *state.group, *state.key, state.size, state.rank)
            )
        state = _advance_rank_state(state, last_row, name, order_by, within)
    offset_columns = [
        _PARTITION_ID,
        *(F.col(c).alias(f"_before_{c}") for c in (*within, *order_by)),
    ]
    offset_columns += [
        F.col(name).alias("_size_before"),
        F.col(name).alias("_rank_before"),
    ]
    offsets = create_small_dataframe(
        df.sparkSession, offset_rows, ranked.select(offset_columns).schema
    )

    def matches_boundary(columns: Sequence[str]) -> Column:
        return all_not_null("_size_before") & all_of(
            F.col(c).eqNullSafe(F.col(f"_before_{c}")) for c in columns
        )

    rank = (
        F.when(matches_boundary([*within, *order_by]), F.col("_rank_before"))
        .when(matches_boundary(within), F.col("_size_before") + F.col(name))
        .otherwise(F.col(name))
    )
    return ranked.join(F.broadcast(offsets), _PARTITION_ID, "left").select(
        *df.columns, rank.alias(name)
    )


def with_running_totals(
    df: DataFrame, amounts: Mapping[str, Column], order_by: Ordering
) -> DataFrame:
    """Add a cumulative sum column per entry in ``amounts``. Amounts must be non-null and ``order_by`` unique."""
    sort_columns = _sort_columns(order_by)
    local_window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = materialize(
        _range_partition(df, sort_columns).withColumns(
            {
                "_row": F.count("*").over(local_window),
                **{name: F.sum(a).over(local_window) for name, a in amounts.items()},
            }
        )
    )
    partition_totals = local_sums.groupBy(_PARTITION_ID).agg(
        *(F.max_by(name, "_row").alias(f"_before_{name}") for name in amounts)
    )
    totals = sorted(partition_totals.collect())
    if len(totals) <= 1:
        return local_sums.drop(_PARTITION_ID, "_row")

    offset_window = Window.orderBy(_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = create_small_dataframe(
        df.sparkSession, totals, partition_totals.schema
    ).withColumns(
        {
            f"_before_{name}": F.zeroifnull(
                F.sum(f"_before_{name}").over(offset_window)
            )
            for name in amounts
        }
    )
    running_totals = [
        (F.col(name) + F.col(f"_before_{name}").cast(dtype)).cast(dtype).alias(name)
        for name, dtype in local_sums.select(*amounts).dtypes
    ]
    return local_sums.join(F.broadcast(offsets), _PARTITION_ID).select(
        *df.columns, *running_totals
    )


def _sort_columns(order_by: Ordering) -> list[Column]:
    return [direction(name) for name, direction in order_by.items()]


def _range_partition(df: DataFrame, sort_columns: Sequence[Column]) -> DataFrame:
    return df.repartitionByRange(*sort_columns).withColumn(
        _PARTITION_ID, F.spark_partition_id()
    )


def _advance_rank_state(
    state: _RankState | None,
    last_row: Row,
    name: str,
    order_by: Ordering,
    within: Sequence[str],
) -> _RankState:
    """Update the state from a partition's last row. Only that row's group and ties can span into the next partition."""
    group = tuple(last_row[c] for c in within)
    key = tuple(last_row[c] for c in order_by)
    if state is None or state.group != group:
        return _RankState(group, key, last_row["_row"], last_row[name])
    rank = state.rank if state.key == key else state.size + last_row[name]
    return _RankState(group, key, state.size + last_row["_row"], rank)
