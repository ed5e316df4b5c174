"""Insert and update rows from a caller-supplied DataFrame, for changes that don't come through the request log.

Columns are matched by name, and strings are parsed as the declared type. Rows are ordered by ``seq``, a unique number.
There is no feed watermark, so calls are not idempotent: each is one commit, and calling again reapplies the rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import any_of, first_matching_label
from plenaria.operators.constraints import validate_rows
from plenaria.operators.joins import mark_matches
from plenaria.operators.moves import TERM_COLUMNS
from plenaria.operators.patches import validate_patches
from plenaria.operators.serials import highest_id, with_serial_ids
from plenaria.operators.updates import get_latest_per_key, upsert_rows
from plenaria.plans.writes.inserts import accepted_rows, if_accepted, screened_outcome
from plenaria.plans.writes.job import seed_tables
from plenaria.schema import AS_OF, ENTITY_TABLES, TABLES, id_column
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.requests import FIELD_PARSERS
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Write, append, open_warehouse, replace


def append_rows(
    spark: SparkSession,
    source: Source,
    table: str,
    df: DataFrame,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Assign the next ids of ``table`` to the rows of ``df`` and append the valid ones. Omitted columns are null.

    Returns ``seq``, ``outcome`` and the new id. The outcome is ``unreadable``, one of the initial load's rejection
    reasons, or ``accepted``.
    """
    if table not in ENTITY_TABLES or table == "conferences":
        raise ValueError(
            f"{table} has rules of its own, and takes rows through insert_by_name or its ingest job"
        )
    warehouse = open_warehouse(spark, output, "append_rows")
    db = open_database(spark, source).updated_from(warehouse)
    id_col, *columns = TABLES[table].names
    rows_with_ids = materialize(
        with_serial_ids(
            _conform_to_schema(df, table, columns),
            id_col,
            highest_id(id_col, db[table]),
        )
    )
    validated = materialize(
        validate_rows(rows_with_ids, table, db, db[table], as_of).withColumn(
            "outcome", screened_outcome()
        )
    )
    writes = [append(table, accepted_rows(validated, table))]
    warehouse.commit([*seed_tables(db, warehouse, writes), *writes])
    return validated.select("seq", "outcome", *if_accepted(id_col))


def update_rows(
    spark: SparkSession,
    source: Source,
    table: str,
    df: DataFrame,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Patch rows of ``table`` by id with the non-null values of ``df``, revalidating the table's constraints.

    Returns the outcomes of :func:`patch_table`.
    """
    if table not in ENTITY_TABLES or (
        table == "conferences" and {"venue_id", *TERM_COLUMNS} & set(df.columns)
    ):
        raise ValueError(
            f"these columns of {table} cannot be patched directly: {df.columns}"
        )
    warehouse = open_warehouse(spark, output, "update_rows")
    db = open_database(spark, source).updated_from(warehouse)
    write, outcomes = patch_table(
        db, table, _conform_to_schema(df, table, TABLES[table].names), as_of
    )
    warehouse.commit([write])
    return outcomes


def patch_table(
    db: Database, table: str, patches: DataFrame, as_of: date = AS_OF
) -> tuple[Write, DataFrame]:
    """Apply ``patches`` in ``seq`` order. Returns the table write and a DataFrame of ``seq``, id and ``outcome``.

    Each patch is validated on top of those applied before it, so partial updates accumulate and a rejected patch has no
    effect. The outcome is the first match among ``not_found``, ``unreadable``, the initial load's rejection reasons,
    and ``applied``.
    """
    id_col = id_column(table)
    patches = materialize(patches)
    validated = validate_patches(patches.filter("NOT unreadable"), table, db, as_of)
    latest_records = get_latest_per_key(validated.filter("reason IS NULL"), id_col)
    precheck_failures = {
        "not_found": ~F.col("found"),
        "unreadable": F.col("unreadable"),
    }
    outcome = first_matching_label(
        precheck_failures, otherwise=F.coalesce("reason", F.lit("applied"))
    ).alias("outcome")
    flagged = mark_matches(patches, db[table].select(id_col), "found")
    outcomes = flagged.join(validated.select("seq", "reason"), "seq", "left")
    return replace(
        table, upsert_rows(db[table], latest_records, id_col)
    ), outcomes.select("seq", id_col, outcome)


def _conform_to_schema(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Return ``seq``, ``columns`` cast to their declared types, and an ``unreadable`` flag for parse failures."""
    if unexpected_columns := set(df.columns) - {"seq", *columns}:
        raise ValueError(f"{table} takes no values for {sorted(unexpected_columns)}")
    raw_values = {
        name: (F.col(name) if name in df.columns else F.lit(None)).cast("string")
        for name in columns
    }
    parsed_values = {
        name: (
            FIELD_PARSERS[name](text)
            if name in FIELD_PARSERS
            else text.try_cast(TABLES[table][name].dataType)
        )
        for name, text in raw_values.items()
    }
    has_parse_error = any_of(
        raw_values[name].isNotNull() & parsed_values[name].isNull() for name in columns
    ).alias("unreadable")
    return df.select(
        F.col("seq").cast("long"),
        *(parsed_values[name].alias(name) for name in columns),
        has_parse_error,
    ).distinct()
