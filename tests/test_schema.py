"""Test the schema invariants that the operators rely on, so that a schema change cannot silently break them."""

from __future__ import annotations

import pytest

from plenaria.schema import CHECKS, RELATIONS, CONSTRAINED_TABLES, TABLES

pytestmark = pytest.mark.parametrize("relation", RELATIONS.values(), ids=RELATIONS)


def test_constraints_reference_columns_of_their_table(relation):
    constrained_columns = {
        *relation.required,
        *relation.widths,
        *relation.key,
        *(fk.column for fk in relation.foreign_keys),
    }
    assert constrained_columns <= set(TABLES[relation.table].names)
    assert all(CHECKS[name].table == relation.table for name in relation.checks)


def test_parent_tables_are_declared_before_child_tables(relation):
    assert all(
        CONSTRAINED_TABLES.index(fk.parent) < CONSTRAINED_TABLES.index(relation.table)
        for fk in relation.foreign_keys
    )


def test_declared_key_includes_all_foreign_key_columns(relation):
    assert not relation.key or all(
        fk.column in relation.key for fk in relation.foreign_keys
    )
