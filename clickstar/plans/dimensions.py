"""Load the six insert-only dimensions and map between their natural and surrogate keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.times import calendar_parts
from clickstar.operators.joins import (
    get_broadcast_threshold,
    lookup_join_all,
    prefilter_by_keys,
)
from clickstar.operators.ranking import first_per_key, with_surrogate_keys
from clickstar.schemas import (
    DIM_DATE,
    DIMENSIONS,
    FACT,
    SURROGATE_KEY_DIMENSIONS,
    TableSpec,
)
from clickstar.session import cached
from clickstar.sources.tables import Table
from clickstar.sources.warehouse import Warehouse

# Estimated bytes per member, including its surrogate key but excluding the natural key strings.
_MEMBER_BYTES = 16


def members(events: DataFrame, dimension: TableSpec) -> DataFrame:
    """Extract distinct members from enriched events, taking attributes from each one's first event."""
    natural_key = list(dimension.natural_key)
    valid_events = events.dropna(subset=natural_key)
    if dimension is DIM_DATE:
        return (
            valid_events.select("date_key")
            .distinct()
            .withColumns(calendar_parts(F.col("date_key")))
        )
    attribute_cols = [
        name for name in dimension.columns if name not in (dimension.key, *natural_key)
    ]
    if not attribute_cols:
        return valid_events.select(*natural_key).distinct()
    candidates = valid_events.select(*natural_key, *attribute_cols, "arrival")
    return first_per_key(candidates, natural_key, "arrival").drop("arrival")


@dataclass(frozen=True)
class MemberKeyAssignment:
    """Existing or newly assigned keys for the dimension members referenced by a batch of events.

    Attributes:
        keys: One row per `member`, with its `surrogate` key and an `is_new` flag.
        growing: The dimensions that have new members to insert.
        sizes: The estimated size in bytes of each dimension's rows in `keys`.
        in_one_task: Whether `events` and `keys` are small and have one partition each.
    """

    events: DataFrame
    keys: DataFrame
    growing: Sequence[TableSpec]
    sizes: Mapping[TableSpec, int]
    in_one_task: bool

    def merge_into(self, table: Table) -> int:
        """Insert new members into the dimension and return the number inserted."""
        spec = table.spec
        new_keys = self.keys.filter("is_new").hint("merge")
        batch_members = members(self.events, spec)
        new_rows = batch_members.join(new_keys, F.expr(f"member = {_member_sql(spec)}"))
        has_surrogate_key = spec in SURROGATE_KEY_DIMENSIONS
        return table.append(
            new_rows.withColumnRenamed("surrogate", spec.key)
            if has_surrogate_key
            else new_rows
        )

    def keyed_events(self) -> DataFrame:
        """Return the events with their five surrogate keys; null natural keys map to null."""
        broadcast_threshold = get_broadcast_threshold(self.events)
        large_dimensions = [
            spec
            for spec in SURROGATE_KEY_DIMENSIONS
            if not self.in_one_task and self.sizes.get(spec, 0) > broadcast_threshold
        ]
        keyed = lookup_join_all(
            self.events,
            ((self._of(spec), spec.natural_key) for spec in large_dimensions),
        )
        for spec in SURROGATE_KEY_DIMENSIONS:
            if self.in_one_task:
                # All five joins reuse the same broadcast.
                keys = self.keys.selectExpr(
                    f"member AS {spec.name}", f"surrogate AS {spec.key}"
                )
                join_condition = F.expr(f"{spec.name} = {_member_sql(spec)}")
                keyed = keyed.join(F.broadcast(keys), join_condition, "left")
            elif spec not in large_dimensions:
                keyed = keyed.join(
                    F.broadcast(self._of(spec)), list(spec.natural_key), "left"
                )
        return keyed.drop(*(spec.name for spec in SURROGATE_KEY_DIMENSIONS))

    def _of(self, spec: TableSpec) -> DataFrame:
        key_exprs = (
            f"member.parts[{i}] AS {name}" for i, name in enumerate(spec.natural_key)
        )
        dimension_keys = self.keys.filter(
            f"member.dimension = {DIMENSIONS.index(spec)}"
        )
        return dimension_keys.selectExpr(*key_exprs, f"surrogate AS {spec.key}")


@contextmanager
def numbered_members(
    tables: Sequence[Table], events: DataFrame, small_batch_size: int | None = None
) -> Iterator[MemberKeyAssignment]:
    """Look up the events' members in several dimensions at once and assign keys to new members.

    Args:
        small_batch_size: An upper bound on the event count. Set only if the events fit in one
            task and are in a single partition.
    """
    members_sql = ", ".join(_member_sql(table.spec) for table in tables)
    batch_members = (
        events.selectExpr(f"explode(array({members_sql})) AS member")
        .dropna()
        .distinct()
    )
    max_keys_sql = ", ".join(
        f"{DIMENSIONS.index(t.spec)}, {t.greatest_key()}L" for t in tables
    )
    key_offset = F.expr(f"map({max_keys_sql})[member.dimension]")
    with ExitStack() as stack:
        max_members = (
            stack.enter_context(cached(batch_members)).count()
            if small_batch_size is None
            else small_batch_size * len(tables)
        )
        existing = prefilter_by_keys(
            reduce(lambda a, b: a.union(b), map(_read_stored_members, tables)),
            batch_members,
            max_members,
        )
        combined = batch_members.selectExpr(
            "member", "NULL AS stored", "true AS is_new"
        ).union(existing)
        resolved_members = (
            (combined if small_batch_size is None else combined.repartition(1))
            .groupBy("member")
            .agg(F.expr("min(stored) AS stored"), F.expr("bool_and(is_new) AS is_new"))
        )
        keys = with_surrogate_keys(
            resolved_members,
            "unused",
            key_offset,
            ["member.parts"],
            group=["member.dimension", "is_new"],
        ).selectExpr("member", "is_new", "if(is_new, unused, stored) AS surrogate")
        stack.enter_context(cached(keys))
        keys = keys if small_batch_size is None else keys.coalesce(1)
        size_bytes = F.expr(
            f"sum(octet_length(concat_ws('', member.parts)) + {_MEMBER_BYTES})"
        )
        dimension_stats = (
            keys.groupBy("member.dimension")
            .agg(F.bool_or("is_new"), size_bytes)
            .collect()
        )
        changed_dimensions = [
            DIMENSIONS[i] for i, has_new, _ in dimension_stats if has_new
        ]
        sizes = {DIMENSIONS[i]: total_bytes for i, _, total_bytes in dimension_stats}
        yield MemberKeyAssignment(
            events,
            keys,
            changed_dimensions,
            sizes,
            in_one_task=small_batch_size is not None,
        )


def merge_dimension(table: Table, events: DataFrame) -> int:
    """Insert new dimension members and return the number inserted. Existing rows are never updated."""
    required_cols = (
        name
        for name in events.columns
        if name in table.spec.columns or name == "arrival"
    )
    with cached(events.select(*required_cols)) as projected, numbered_members(
        [table], projected
    ) as assignment:
        return assignment.merge_into(table)


def with_dimension_keys(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the five surrogate keys; null or unknown natural keys map to null."""

    def read_keys(spec: TableSpec) -> DataFrame:
        # Files do not enforce unique natural keys, so deduplicate to prevent join fan-out.
        return (
            warehouse.read(spec)
            .groupBy(*spec.natural_key)
            .agg(F.min(spec.key).alias(spec.key))
        )

    return lookup_join_all(
        events,
        ((read_keys(spec), spec.natural_key) for spec in SURROGATE_KEY_DIMENSIONS),
    )


def with_dimension_attributes(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Enrich facts with attributes from the five surrogate-key dimensions, or nulls if unmatched."""

    def read_attributes(spec: TableSpec) -> DataFrame:
        attribute_cols = (name for name in spec.columns if name not in FACT.columns)
        return warehouse.read(spec).select(spec.key, *attribute_cols)

    return lookup_join_all(
        facts,
        ((read_attributes(spec), [spec.key]) for spec in SURROGATE_KEY_DIMENSIONS),
    )


def _member_sql(spec: TableSpec) -> str:
    """Build SQL for a row's member struct, typed alike for all dimensions; null if any key part is null."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in spec.natural_key)
    key_parts_sql = ", ".join(f"string({name})" for name in spec.natural_key)
    struct_sql = f"named_struct('dimension', {DIMENSIONS.index(spec)}, 'parts', array({key_parts_sql}))"
    return f"if({not_null_sql}, {struct_sql}, NULL)"


def _read_stored_members(table: Table) -> DataFrame:
    columns = (
        f"{_member_sql(table.spec)} AS member",
        f"{table.spec.key} AS stored",
        "false AS is_new",
    )
    return table.keys().selectExpr(*columns).filter("member IS NOT NULL")
