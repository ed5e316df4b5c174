"""Schema constraints as Spark expressions and joins, shared by the audits and by every job that writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, any_of, first_matching_label, is_true
from plenaria.functions.text import unpadded_length
from plenaria.operators.frames import union_all
from plenaria.operators.joins import join_aggregate
from plenaria.operators.sieve import BloomPrefilter, should_prefilter
from plenaria.operators.spreading import plan_repartition, repartition_by_size
from plenaria.schema import (
    AS_OF,
    CHECKS,
    FEEDS,
    id_column,
    get_parent_tables,
    get_relations,
)
from plenaria.sources.database import Database
from plenaria.sources.scratch import materialize

ROW_VIOLATIONS = ("too_long", "missing", "check")
"""Violations that can be detected from a single row, in reporting order."""


def missing_value_conditions(table: str) -> dict[str, Column]:
    """Map each required column to the condition that it is null in a row that requires it."""
    kinds_by_column = defaultdict(list)
    for relation in get_relations(table):
        for column in relation.required:
            kinds_by_column[column].append(relation.kind)
    return {
        column: _restrict_to_kinds(kinds, F.col(column).isNull())
        for column, kinds in kinds_by_column.items()
    }


def widths(table: str) -> dict[str, Column]:
    """Map each length-limited column to its declared width, which is null in rows where the limit doesn't apply."""
    cases = defaultdict(list)
    for relation in get_relations(table):
        applies = relation.applies
        for column, width in relation.widths.items():
            cases[column].append(F.when(applies, width))
    return {
        column: F.coalesce(*widths_by_kind) for column, widths_by_kind in cases.items()
    }


def fails_check(check_name: str, as_of: date = AS_OF) -> Column:
    """Return whether a row violates the named check constraint."""
    check = CHECKS[check_name]
    value = F.col(check.column)
    return value.isNotNull() & ~check.holds(value, as_of)


def row_violation_conditions(table: str, as_of: date = AS_OF) -> dict[str, Column]:
    """Return the condition for each of :data:`ROW_VIOLATIONS`."""
    checks = [
        (relation.applies, name)
        for relation in get_relations(table)
        for name in relation.checks
    ]
    return {
        "too_long": any_of(
            unpadded_length(column) > width for column, width in widths(table).items()
        ),
        "missing": any_of(missing_value_conditions(table).values()),
        "check": any_of(applies & fails_check(name, as_of) for applies, name in checks),
    }


def trim_to_width(df: DataFrame, table: str) -> DataFrame:
    """Trim trailing spaces beyond each column's declared width. Values that would still be too long are unchanged."""
    trimmed_columns = {
        column: F.when(
            unpadded_length(column) <= width, F.substring(column, 1, width)
        ).otherwise(F.col(column))
        for column, width in widths(table).items()
    }
    return df.withColumns(trimmed_columns)


def mark_row_violations(df: DataFrame, table: str, as_of: date = AS_OF) -> DataFrame:
    """Trim text to its declared width, then add a flag column for each of :data:`ROW_VIOLATIONS`.

    Checks run on the text as it would be stored, so the committee type ``"sc "`` passes.
    """
    return trim_to_width(df, table).withColumns(row_violation_conditions(table, as_of))


def parent_id(table: str, parent: str) -> Column:
    """Return the foreign key from ``table`` to ``parent``, or null for row kinds that don't use that column."""
    kinds = [
        relation.kind
        for relation in get_relations(table)
        for key in relation.foreign_keys
        if key.parent == parent
    ]
    return F.when(_restrict_to_kinds(kinds, F.lit(True)), F.col(id_column(parent)))


def mark_orphans(
    df: DataFrame, table: str, db: Database, parents: Sequence[str] | None = None
) -> DataFrame:
    """Add a flag per parent table, such as ``unknown_session``, that is true if the referenced id is not in ``db``.

    Pass ``parents`` to check only a subset of the parent tables.
    """
    for parent in get_parent_tables(table) if parents is None else parents:
        foreign_key = parent_id(table, parent)
        flag_col = orphan_flag_names(table)[parent]
        parent_ids = db[parent].select(F.col(id_column(parent)).alias("_parent"))
        df = df.join(parent_ids, foreign_key == F.col("_parent"), "left")
        df = df.withColumn(
            flag_col, foreign_key.isNotNull() & F.col("_parent").isNull()
        ).drop("_parent")
    return df


def orphan_flag_names(table: str) -> dict[str, str]:
    """Map each parent table to the name of the flag column that :func:`mark_orphans` adds for it."""
    return {
        parent: f"unknown_{parent.removesuffix('s')}"
        for parent in get_parent_tables(table)
    }


def unique_key_columns(table: str) -> dict[str, Column]:
    """Return unique key expressions that cover every row kind in ``table``, or an empty dict if it has no key."""
    keyed_relations = [relation for relation in get_relations(table) if relation.key]
    key_cols = (
        {"_kind": F.col("kind")}
        if any(relation.kind for relation in keyed_relations)
        else {}
    )
    for position, columns in enumerate(
        zip(*(relation.key for relation in keyed_relations), strict=True)
    ):
        by_kind = (
            F.when(relation.applies, F.col(column))
            for relation, column in zip(keyed_relations, columns)
        )
        key_cols[f"_key{position}"] = F.coalesce(*by_kind)
    return key_cols


def with_first_id_per_key(
    df: DataFrame,
    table: str,
    eligible: Column | None = None,
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``first_id``: the id of the row that takes precedence for this row's unique key, possibly the row itself.

    A row in ``stored_df`` takes precedence if there is one, otherwise the ``eligible`` row with the lowest id. A key
    with a null part never matches another. Only conflicting keys are joined back, and there are usually few of them.

    Feed tables are also deduplicated. The join has already co-located exact duplicates, so this adds no shuffle.
    """
    id_col = id_column(table)
    key_cols = unique_key_columns(table)
    if not key_cols:
        return _deduplicate_if_feed(df, table).withColumn("first_id", F.col(id_col))
    keyed_df = df.withColumns(key_cols)
    candidates = keyed_df.filter(all_not_null(*key_cols))
    candidates = (
        candidates if eligible is None else candidates.filter(eligible)
    ).select(*key_cols, id_col)
    first_ids = candidates.groupBy(*key_cols).agg(
        F.min(id_col).alias("first_id"), F.max(id_col).alias("_last")
    )
    if stored_df is not None:
        matched_df = join_aggregate(
            stored_df.withColumns(key_cols), first_ids, key_cols, "left_semi"
        )
        first_ids = first_ids.join(
            matched_df.groupBy(*key_cols).agg(F.min(id_col).alias("_stored")),
            list(key_cols),
            "left",
        )
        first_ids = first_ids.withColumn("first_id", F.coalesce("_stored", "first_id"))
    conflicts = first_ids.filter(F.col("first_id") != F.col("_last")).select(
        *key_cols, "first_id"
    )
    joined_df = _deduplicate_if_feed(
        join_aggregate(keyed_df, conflicts, key_cols, "left"), table
    ).drop(*key_cols)
    return joined_df.withColumn("first_id", F.coalesce("first_id", id_col))


def validate_rows(
    df: DataFrame,
    table: str,
    db: Database,
    stored_df: DataFrame | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Validate ``df`` against all constraints of ``table``, looking up parent rows in ``db``.

    Returns each row once, with text trimmed to its declared width. Adds ``reason``, which is null for a valid row and
    otherwise the first of ``too_long``, ``missing``, ``check``, ``orphan`` and ``duplicate`` that applies. For callers
    that prioritise violations differently, it also adds one flag per row violation and per parent, and ``first_id``
    as in :func:`with_first_id_per_key`.

    Every unique key includes its relation's foreign keys, so rows that share a key are either all orphans or all
    non-orphans. Key conflicts can therefore be resolved before the parent lookups.
    """
    reasons = {violation: F.col(violation) for violation in ROW_VIOLATIONS}
    eligible = ~any_of(reasons.values())
    validated_df = _mark_partitioned_by_parent(
        df, table, db, eligible, stored_df, as_of
    )
    if validated_df is None:
        flagged_df = mark_row_violations(df, table, as_of)
        validated_df = mark_orphans(
            with_first_id_per_key(flagged_df, table, eligible, stored_df), table, db
        )
    reasons["orphan"] = any_of(map(F.col, orphan_flag_names(table).values()))
    reasons["duplicate"] = is_true(F.col("first_id") != F.col(id_column(table)))
    return validated_df.withColumn("reason", first_matching_label(reasons))


def split_suspect_rows(
    df: DataFrame, table: str, db: Database, as_of: date = AS_OF
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into suspect rows that need :func:`validate_rows` and known-valid rows, both trimmed to width.

    A small table is not prefiltered and returns ``(df, None)``.

    A row is valid if it has no row-level violation, exact duplicate, key conflict or missing parent. Only ids and keys
    are shuffled to determine this. All rows that share a duplicated key are suspect, so validating them never
    requires a row from the valid side.
    """
    if not should_prefilter(df):
        return df, None
    flagged_df = mark_row_violations(df, table, as_of)
    flag_cols = list(ROW_VIOLATIONS)
    key_cols = unique_key_columns(table) or (
        {"_id": F.col(id_column(table))} if table in FEEDS else {}
    )
    if key_cols:
        keys_df = repartition_by_size(
            flagged_df.withColumns(key_cols).select(*key_cols), *key_cols
        )
        duplicate_keys = materialize(
            keys_df.groupBy(*key_cols).count().filter("count > 1").drop("count")
        )
        flagged_df = BloomPrefilter(duplicate_keys).mark(
            flagged_df, "_repeated", *key_cols.values()
        )
        flag_cols.append("_repeated")
    if get_parent_tables(table):
        flagged_df = _mark_suspected_orphans(flagged_df, table, db, df)
        flag_cols += orphan_flag_names(table).values()
    is_suspect = any_of(map(F.col, flag_cols))
    suspect_df = flagged_df.filter(is_suspect).select(*df.columns)
    if unique_key_columns(table):
        # Resolving key conflicts takes several passes, and each would otherwise rescan the whole table.
        suspect_df = materialize(suspect_df)
    return suspect_df, flagged_df.filter(~is_true(is_suspect)).select(*df.columns)


def _mark_suspected_orphans(
    flagged_df: DataFrame, table: str, db: Database, source_df: DataFrame
) -> DataFrame:
    """Add the flags of :func:`mark_orphans` using Bloom filters: true for every orphan, with a few false positives.

    ``source_df`` holds the same rows without flags. A single scan of it finds the missing ids for all parents.
    """
    parents = get_parent_tables(table)
    foreign_keys = [parent_id(table, parent).cast("long") for parent in parents]
    referenced_ids = source_df.select(
        F.posexplode(F.array(*foreign_keys)).alias("parent", "id")
    )
    stored_ids = union_all(
        db[parent].select(F.lit(index), id_column(parent)).toDF("parent", "id")
        for index, parent in enumerate(parents)
    )
    missing_ids = materialize(
        _find_missing_ids(referenced_ids, stored_ids, per=["parent"])
    )
    for index, (flag_col, foreign_key) in enumerate(
        zip(orphan_flag_names(table).values(), foreign_keys)
    ):
        flagged_df = BloomPrefilter(
            missing_ids.filter(F.col("parent") == index).select("id")
        ).mark(flagged_df, flag_col, foreign_key)
    return flagged_df


def _find_missing_ids(
    referenced_ids: DataFrame, stored_ids: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return each ``id`` in ``referenced_ids`` that is not in ``stored_ids``, within each ``per`` group.

    Adjacent ids are packed into 64-bit bitmaps to reduce the shuffle size.
    """

    def to_bitmap(ids: DataFrame, output_col: str) -> DataFrame:
        return ids.dropna().selectExpr(
            *per, "id >> 6 AS word", f"shiftleft(1L, int(id & 63)) AS {output_col}"
        )

    words = union_all(
        [to_bitmap(referenced_ids, "wanted"), to_bitmap(stored_ids, "stored")]
    ).groupBy(*per, "word")
    missing_bits = words.agg(
        F.expr("bit_or(wanted) & ~coalesce(bit_or(stored), 0L)").alias("bits")
    ).filter("bits <> 0")
    positions = missing_bits.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    return positions.filter("getbit(bits, position) = 1").selectExpr(
        *per, "(word << 6) + position AS id"
    )


def _mark_partitioned_by_parent(
    df: DataFrame,
    table: str,
    db: Database,
    eligible: Column,
    stored_df: DataFrame | None,
    as_of: date,
) -> DataFrame | None:
    """Add the flags and ``first_id`` of :func:`validate_rows`, partitioning by a foreign key within the unique key.

    Returns ``None`` if there is no such foreign key or the rows don't partition well by it.

    A single shuffle on that foreign key co-locates exact duplicates, conflicting keys and the parent row. Row
    violation flags are computed after the shuffle, so they don't add to its size.
    """
    keys = [relation.key for relation in get_relations(table)]
    parents_in_key = [
        parent
        for parent in get_parent_tables(table)
        if all(id_column(parent) in key for key in keys)
    ]
    if not parents_in_key:
        return None
    id_col = id_column(table)
    key_cols = unique_key_columns(table)
    parent = parents_in_key[-1]
    stored_key_dfs = []
    if stored_df is not None:
        stored_key_cols = [
            name
            for name in stored_df.columns
            if name == "kind" or any(name in key for key in keys)
        ]
        stored_key_dfs.append(
            stored_df.select(*stored_key_cols, F.col(id_col).alias("_stored")).filter(
                "_stored IS NOT NULL"
            )
        )
    repartition = plan_repartition(union_all([df, *stored_key_dfs]), id_column(parent))
    if repartition is None:
        return None

    incoming_df = mark_orphans(
        df, table, db, [other for other in get_parent_tables(table) if other != parent]
    )
    shuffled_df = repartition(
        union_all(
            [
                incoming_df.withColumn("_stored", F.lit(None).cast("long")),
                *stored_key_dfs,
            ]
        )
    )
    flagged_df = _deduplicate_if_feed(
        mark_row_violations(shuffled_df, table, as_of), table
    )
    key_window = Window.partitionBy(id_column(parent), *key_cols)
    candidate_id = F.when(all_not_null(*key_cols) & eligible, F.col(id_col))
    preferred_id = F.coalesce(
        F.min("_stored").over(key_window), F.min(candidate_id).over(key_window)
    )
    first_id = F.when(
        preferred_id != F.max(candidate_id).over(key_window), preferred_id
    ).otherwise(F.col(id_col))
    resolved_df = (
        flagged_df.withColumns(key_cols)
        .withColumn("first_id", first_id)
        .filter("_stored IS NULL")
    )
    # Join last, so that stored rows are already filtered out and the join can reuse the window's sort order.
    return mark_orphans(resolved_df.drop("_stored", *key_cols), table, db, [parent])


def _deduplicate_if_feed(df: DataFrame, table: str) -> DataFrame:
    return df.distinct() if table in FEEDS else df


def _restrict_to_kinds(kinds: list[str | None], condition: Column) -> Column:
    return condition if None in kinds else F.col("kind").isin(kinds) & condition
