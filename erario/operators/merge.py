"""Upsert by key: insert new keys, update rows whose compared columns changed, and delete only on request."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.times import wall_clock
from erario.operators.lookup import join_lookup
from erario.session import cached, materialize_with_size, create_small_dataframe
from erario.sources.places import PLACE
from erario.sources.table import (
    Partitioning,
    Snapshot,
    StoredTable,
    format_partition_label,
)

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNMATCHED = "unmatched"
AMBIGUOUS = "ambiguous"
DELETED = "deleted"

# Skew threshold: a single task can comfortably process this many target rows for one key.
HOT_KEY_ROWS = 100_000

_MATCH_COUNT = "_rivals"
_DECISION = "_decision"


def incoming(column: str) -> str:
    """Return the alias of a source column in the output of ``plan_merge``."""
    return f"new_{column}"


def differs(column: str) -> Column:
    """Return a null-safe check that a column's target and source values differ in a merge plan."""
    return ~F.col(column).eqNullSafe(F.col(incoming(column)))


def figures(columns: Sequence[str]) -> Column:
    """Pack numeric columns into a struct for comparison, treating null as zero."""
    return F.struct(
        *(F.zeroifnull(column).alias(f"figure_{n}") for n, column in enumerate(columns))
    )


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging source rows into a target table.

    Rows are matched on ``keys``. A target row takes the source's ``updated`` columns only if one of
    the ``compared`` columns differs. Null keys never match.
    """

    keys: tuple[str, ...]
    updated: tuple[str, ...]
    compared: tuple[str, ...]
    inserted_at: str
    updated_at: str
    null_is_zero: bool = True

    def noticing(self, columns: Sequence[str]) -> MergeRule:
        """Return a copy that updates on any difference in ``columns``, treating null and zero as distinct."""
        return replace(self, compared=tuple(columns), null_is_zero=False)

    def fingerprint(self, *, of_source: bool = False) -> Column:
        names = [incoming(column) if of_source else column for column in self.compared]
        if self.null_is_zero:
            return figures(names)
        return F.struct(
            *(F.col(name).alias(f"figure_{n}") for n, name in enumerate(names))
        )


@dataclass(frozen=True)
class MergeCounts:
    """Row counts by action for each partition the source covers, plus the number of rejected rows."""

    by_partition: Mapping[object, Counter] = field(default_factory=dict)
    rows_rejected: int = 0

    def of(self, action: str) -> int:
        return sum(actions[action] for actions in self.by_partition.values())

    @property
    def rows_inserted(self) -> int:
        return self.of(INSERTED)

    @property
    def rows_updated(self) -> int:
        return self.of(UPDATED)

    @property
    def changed_partitions(self) -> list[str]:
        write_actions = {INSERTED, UPDATED, DELETED}
        return [
            format_partition_label(value)
            for value, actions in self.by_partition.items()
            if write_actions & actions.keys()
        ]


class AmbiguousMergeError(RuntimeError):
    def __init__(self, ambiguous_rows: int):
        super().__init__(
            f"{ambiguous_rows} stored rows would be updated by two or more source rows"
        )
        self.ambiguous_rows = ambiguous_rows


def plan_merge(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    *,
    unique_keys: bool = True,
    hot_keys: bool = True,
) -> DataFrame:
    """Build a merge plan with one row per target row and one per source row with a new key.

    Target columns keep their names, source columns are aliased by ``incoming``, and ``action`` holds the
    merge action. Target rows sharing a key are evaluated independently. Pass ``unique_keys=False`` if the source
    may have duplicate keys: a target row that several source rows would update is then marked 'ambiguous'.
    Handling skewed target keys costs an extra shuffle of the source; ``hot_keys=False`` avoids it.
    """
    keys = list(rule.keys)
    aliased_source = source.select(
        *keys, *(F.col(column).alias(incoming(column)) for column in rule.updated)
    )
    target_keys = target.select(keys).distinct()
    join = join_lookup if hot_keys else _join_preserving_partitioning
    # Use a left join plus an anti join, because Spark cannot split skewed partitions in a full outer join.
    if unique_keys:
        joined = _join_unique_source(target, aliased_source, rule, join)
        inserts = aliased_source.join(target_keys, keys, "left_anti")
    else:
        joined = _join_source_with_duplicates(target, aliased_source, rule, join)
        inserts = join_lookup(aliased_source, target_keys, keys, "left_anti")
    match_count = F.col(_MATCH_COUNT)
    action = (
        F.when(match_count.isNull(), UNMATCHED)
        .when(match_count == 0, UNCHANGED)
        .when(match_count == 1, UPDATED)
    )
    target_plan = joined.withColumn(ACTION, action.otherwise(AMBIGUOUS)).drop(
        _MATCH_COUNT
    )
    return target_plan.unionByName(
        inserts.withColumn(ACTION, F.lit(INSERTED)), allowMissingColumns=True
    )


def has_hot_key(target: DataFrame, rule: MergeRule) -> bool:
    """Return whether any target key is skewed enough that ``plan_merge`` should split it across tasks."""
    max_rows_per_key = (
        target.groupBy(*rule.keys).count().agg(F.zeroifnull(F.max("count"))).first()[0]
    )
    return max_rows_per_key > HOT_KEY_ROWS


def build_merged_rows(
    plan: DataFrame, rule: MergeRule, run_time: datetime
) -> DataFrame:
    """Return the table rows that result from applying the output of ``plan_merge``."""
    now = wall_clock(run_time)
    is_changed = F.col(ACTION).isin(INSERTED, UPDATED)
    values = {
        column: F.when(is_changed, F.col(incoming(column))).otherwise(F.col(column))
        for column in rule.updated
    }
    values[rule.inserted_at] = F.when(F.col(ACTION) == INSERTED, now).otherwise(
        F.col(rule.inserted_at)
    )
    values[rule.updated_at] = F.when(is_changed, now).otherwise(F.col(rule.updated_at))
    return plan.withColumns(values).drop(ACTION, *map(incoming, rule.updated))


def upsert(
    table: StoredTable,
    source: DataFrame,
    rule: MergeRule,
    run_time: datetime,
    *,
    unique_keys: bool = True,
    complete_for: Sequence[date] = (),
    marks: Mapping[str, int] | None = None,
) -> MergeCounts:
    """Merge ``source`` into a table that is partitioned by one of the rule's keys.

    The source is joined once against the keys and compared columns of the partitions it covers. The merge plan
    is materialized, counted, and applied only to changed partitions. Repeating a merge therefore writes no rows,
    and a rejected or failed merge leaves the table unchanged. ``complete_for`` lists values of the partition
    column for which the source has every key: unmatched target rows with those values are deleted.
    A source that may have duplicate keys is first checked for ambiguous updates in a separate pass.
    """
    if table.partitioning is None or table.partitioning.column not in rule.keys:
        raise ValueError(f"the table must be partitioned by one of {rule.keys}")
    snapshot = table.snapshot()
    column = table.partitioning.column
    action = F.col(ACTION)
    with cached(source) as staged:
        partition_values = staged.select(column)
        if complete_for:
            partition_values = partition_values.union(
                create_small_dataframe(
                    table.spark,
                    [(value,) for value in complete_for],
                    partition_values.schema,
                )
            )
        target = table.read_with_places(
            table.partitions_of(partition_values) if snapshot.folders else [], snapshot
        )
        plan = plan_merge(
            target,
            staged,
            rule,
            unique_keys=unique_keys,
            hot_keys=has_hot_key(target, rule),
        )
        # This count needs only keys and compared columns, so an ambiguous merge fails before full rows are shuffled.
        if not unique_keys and (
            ambiguous_count := plan.filter(action == AMBIGUOUS).count()
        ):
            raise AmbiguousMergeError(ambiguous_count)
        affected = plan.filter(
            (action != UNMATCHED) | F.col(column).isin(list(complete_for))
        )
        plan_with_deletes = affected.withColumn(
            ACTION, F.when(action == UNMATCHED, DELETED).otherwise(action)
        )
        materialized_plan = materialize_merge_plan(
            table, plan_with_deletes, rule, run_time
        )
    counts = _count_actions(materialized_plan, table.partitioning)
    if changed_partitions := counts.changed_partitions:
        commit_merge_plan(table, materialized_plan, changed_partitions, snapshot, marks)
    else:
        table.mark(snapshot, marks or {})
    return counts


def materialize_merge_plan(
    table: StoredTable, plan: DataFrame, rule: MergeRule, run_time: datetime
) -> DataFrame:
    """Materialize each merge action, the location of the row it removes and the row it writes.

    ``plan`` must come from ``plan_merge`` on a target read with ``read_with_places``.
    Target values that an update overwrites are not read unless the rule compares them.
    """
    action = F.col(_DECISION)
    partition_column = table.partitioning.column
    source_values = {column: F.col(incoming(column)) for column in rule.updated}
    rows = build_merged_rows(
        plan.withColumns({**source_values, _DECISION: F.col(ACTION)}), rule, run_time
    )
    data_columns = [name for name in table.schema.names if name != partition_column]
    return materialize_with_size(
        rows.select(
            partition_column,
            action.alias(ACTION),
            *(
                F.when(action.isin(UPDATED, DELETED), F.col(name)).alias(name)
                for name in PLACE
            ),
            *(
                F.when(action.isin(UPDATED, INSERTED), F.col(name)).alias(name)
                for name in data_columns
            ),
        )
    )


def commit_merge_plan(
    table: StoredTable,
    plan: DataFrame,
    partitions: list[str],
    snapshot: Snapshot,
    marks: Mapping[str, int] | None,
) -> None:
    """Commit a materialized merge plan built against ``snapshot``; ``partitions`` must cover all of its changes."""
    removed, added = (
        plan.filter(F.col(ACTION).isin(UPDATED, action))
        for action in (DELETED, INSERTED)
    )
    table.amend(removed, added, partitions, after=snapshot, marks=marks)


def _count_actions(plan: DataFrame, partitioning: Partitioning) -> MergeCounts:
    counts: dict[object, Counter] = {}
    for partition_value, action, row_count in (
        plan.groupBy(partitioning.value(), ACTION).count().collect()
    ):
        counts.setdefault(partition_value, Counter())[action] = row_count
    return MergeCounts(counts)


def _join_preserving_partitioning(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join without reshuffling a lookup that is already partitioned by the join key, unlike ``join_lookup``."""
    return rows.join(lookup, list(keys), how)


def _join_unique_source(
    target: DataFrame, source: DataFrame, rule: MergeRule, join: Callable
) -> DataFrame:
    joined = join(target, source.withColumn(_MATCH_COUNT, F.lit(1)), rule.keys, "left")
    would_update = rule.fingerprint() != rule.fingerprint(of_source=True)
    return joined.withColumn(
        _MATCH_COUNT, F.col(_MATCH_COUNT) * would_update.cast("int")
    )


def _join_source_with_duplicates(
    target: DataFrame, source: DataFrame, rule: MergeRule, join: Callable
) -> DataFrame:
    """Count the source rows that would update each target row, avoiding a many-to-many join.

    Each key's minimum and maximum fingerprints are sufficient. If they differ, a target row equal to neither has
    at least two conflicting updates, and a row equal to one can only be updated unambiguously by the other.
    """
    values = F.struct(*map(incoming, rule.updated))
    versions = source.groupBy(
        *rule.keys, rule.fingerprint(of_source=True).alias("figures")
    ).agg(F.count("*").alias("copies"), F.max(values).alias("values"))
    version = F.struct("figures", "copies")
    source_summary = versions.groupBy(*rule.keys).agg(
        F.sum("copies").alias("_offers"),
        F.min(version).alias("_low"),
        F.max(version).alias("_high"),
        F.min_by("values", "figures").alias("_low_values"),
        F.max_by("values", "figures").alias("_high_values"),
    )
    equals_low, equals_high = (
        rule.fingerprint() == F.col(f"{bound}.figures") for bound in ("_low", "_high")
    )
    equal_count = (
        F.when(equals_low, F.col("_low.copies"))
        .when(equals_high, F.col("_high.copies"))
        .otherwise(0)
    )
    update_values = F.when(equals_low, F.col("_high_values")).otherwise(
        F.col("_low_values")
    )
    return (
        join(target, source_summary, rule.keys, "left")
        .withColumns(
            {_MATCH_COUNT: F.col("_offers") - equal_count, "_rival": update_values}
        )
        .select(*target.columns, "_rival.*", _MATCH_COUNT)
    )
