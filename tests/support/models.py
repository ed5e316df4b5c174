"""Row-by-row reference models of the order-dependent rules in plain Python. They favor simplicity over speed."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import date

from plenaria.schema import ENTITIES, PAYLOAD_FIELDS, TABLES

Tables = dict[str, list[dict]]

# Each entry is (child table, row kind, parent entity, ON DELETE action, ON UPDATE action).
FOREIGN_KEYS = [
    ("organizers", None, "committee", "restrict", "restrict"),
    ("conferences", None, "venue", "restrict", "restrict"),
    ("sessions", None, "conference", "cascade", "restrict"),
    ("sessions", None, "coordinator", "cascade", "cascade"),
    ("agenda", "talk", "session", "restrict", "restrict"),
    ("agenda", "extra", "session", "restrict", "restrict"),
    ("admissions", None, "session", "restrict", "restrict"),
    ("admissions", None, "participant", "cascade", "cascade"),
    ("conference_links", "assignment", "conference", "restrict", "restrict"),
    ("conference_links", "assignment", "organizer", "cascade", "cascade"),
    ("conference_links", "hosting", "venue", "restrict", "restrict"),
    ("conference_links", "hosting", "conference", "cascade", "cascade"),
]

COST_AND_DATE_COLUMNS = ("cost", "start_date", "end_date")


def read(field: str, text: str | None):
    """Parse a payload field into its typed value, returning ``None`` if it is null or invalid."""
    if text is None:
        return None
    trimmed = text.strip(" ")
    if field in ("street_number", "cost"):
        return (
            int(trimmed)
            if re.fullmatch("[+-]?[0-9]+", trimmed) and -(2**31) <= int(trimmed) < 2**31
            else None
        )
    if field == "session_time":
        return (
            (trimmed + ":00")[:8]
            if re.fullmatch("([01][0-9]|2[0-3])(:[0-5][0-9]){1,2}", trimmed)
            else None
        )
    if not field.endswith("_date"):
        return text
    try:
        return (
            date.fromisoformat(trimmed)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", trimmed)
            else None
        )
    except ValueError:
        return None


def typed(request: dict) -> dict:
    """Return the request with its parsed payload fields, plus ``garbled``, the set of fields that failed to parse."""
    payload = request["payload"] or dict.fromkeys(PAYLOAD_FIELDS)
    values = {field: read(field, text) for field, text in payload.items()}
    unparseable_fields = {
        field
        for field in payload
        if payload[field] is not None and values[field] is None
    }
    return {**request, **values, "garbled": unparseable_fields}


def filter_requests(tables: Tables, verb: str, *entities: str) -> list[dict]:
    return [
        typed(row)
        for row in tables["requests"]
        if row["verb"] == verb and row["entity"] in entities
    ]


def too_long(row: dict, **widths: int) -> bool:
    return any(
        len((row[column] or "").rstrip(" ")) > width for column, width in widths.items()
    )


def has_nulls(row: dict, *columns: str) -> bool:
    return any(row[column] is None for column in columns)


def find(tables: Tables, entity: str, row_id: int | None) -> dict | None:
    return next(
        (row for row in tables[f"{entity}s"] if row[f"{entity}_id"] == row_id), None
    )


def get_primary_key(table: str, row: dict) -> int:
    return row[TABLES[table].names[0]]


def clashes(booking: dict, existing_bookings: Iterable[dict]) -> bool:
    return any(
        other["start_date"] <= booking["end_date"]
        and other["end_date"] >= booking["start_date"]
        for other in existing_bookings
        if other["venue_id"] == booking["venue_id"]
        and not has_nulls(other, "venue_id", "start_date", "end_date")
    )


def get_remaining_budget(
    tables: Tables, funder: str, conferences: Iterable[dict]
) -> int | None:
    budget = next(
        (row["budget"] for row in tables["funders"] if row["funder"] == funder), None
    )
    return (
        None
        if budget is None
        else budget
        - sum(row["cost"] or 0 for row in conferences if row["funder"] == funder)
    )


def get_hosted_end_dates(tables: Tables, venue_id: int) -> list[date]:
    links = [
        row
        for row in tables["conference_links"]
        if row["kind"] == "hosting" and row["venue_id"] == venue_id
    ]
    hosted_conferences = [
        find(tables, "conference", link["conference_id"]) for link in links
    ]
    return [row["end_date"] for row in hosted_conferences if row and row["end_date"]]


def find_child_rows(
    tables: Tables, entity: str, row_id: int, event: str, action: str
) -> list[tuple[str, dict]]:
    """Return the rows referencing ``row_id`` through a foreign key with ``action`` on ``event`` (delete or rekey)."""
    return [
        (table, row)
        for table, kind, parent, on_delete, on_rekey in FOREIGN_KEYS
        if parent == entity and action == (on_delete if event == "delete" else on_rekey)
        for row in tables[table]
        if row[f"{entity}_id"] == row_id and row.get("kind") == kind
    ]


def find_rows_to_delete(
    tables: Tables, entity: str, row: dict
) -> list[tuple[str, dict]]:
    """Return ``row`` and the rows its deletion cascades to, or an empty list if a foreign key restricts the delete."""
    cascaded = find_child_rows(tables, entity, row[f"{entity}_id"], "delete", "cascade")
    parents = [
        (entity, row),
        *(("session", child) for table, child in cascaded if table == "sessions"),
    ]
    blocked = any(
        find_child_rows(tables, name, parent[f"{name}_id"], "delete", "restrict")
        for name, parent in parents
    )
    return [] if blocked else [(f"{entity}s", row), *cascaded]


def validate_conference(tables: Tables, request: dict, conferences: list[dict]) -> str:
    if (
        has_nulls(request, "description", "funder", *COST_AND_DATE_COLUMNS)
        or too_long(request, sponsor=30, description=100, funder=30)
        or request["cost"] < 0
        or not find(tables, "venue", request["venue_id"])
    ):
        return "invalid"
    request["funder"] = request["funder"][:30]
    remaining_budget = get_remaining_budget(tables, request["funder"], conferences)
    if remaining_budget is not None and request["cost"] > remaining_budget:
        return "over_budget"
    return "venue_clash" if clashes(request, conferences) else "accepted"


def apply_update(tables: Tables, request: dict) -> str:
    conference = find(tables, "conference", request["conference_id"])
    if not conference:
        return "not_found"
    updated = conference | {
        column: request[column]
        for column in COST_AND_DATE_COLUMNS
        if request[column] is not None
    }
    if (
        request["garbled"].intersection(COST_AND_DATE_COLUMNS)
        or has_nulls(updated, *COST_AND_DATE_COLUMNS)
        or updated["cost"] < 0
    ):
        return "invalid"
    if clashes(
        updated, (other for other in tables["conferences"] if other is not conference)
    ):
        return "venue_clash"
    conference.update(updated)
    return "applied"


def validate_key_change(
    tables: Tables, entity: str, old_id: int | None, new_id: int | None
) -> str:
    checks = {
        "not_found": not find(tables, entity, old_id),
        "invalid": new_id is None,
        "unchanged": new_id == old_id,
        "taken": find(tables, entity, new_id),
        "blocked": find_child_rows(tables, entity, old_id, "rekey", "restrict"),
    }
    return next((outcome for outcome, applies in checks.items() if applies), "applied")


def gate_venue_booking(tables: Tables) -> Iterator[tuple]:
    conferences = list(tables["conferences"])
    for request in filter_requests(tables, "insert", "conference"):
        if has_nulls(request, "venue_id", "start_date", "end_date"):
            outcome = "invalid"
        elif clashes(request, conferences):
            outcome = "venue_clash"
        else:
            outcome = "accepted"
            conferences.append(request)
        yield request["seq"], request["venue_id"], outcome


def gate_budget(tables: Tables) -> Iterator[tuple]:
    conferences = list(tables["conferences"])
    for request in filter_requests(tables, "insert", "conference"):
        remaining_budget = get_remaining_budget(tables, request["funder"], conferences)
        if has_nulls(request, "funder", "cost") or request["cost"] < 0:
            yield request["seq"], "invalid", None
        elif remaining_budget is not None and request["cost"] > remaining_budget:
            yield request["seq"], "over_budget", remaining_budget
        else:
            conferences.append(request)
            yield request["seq"], "accepted", get_remaining_budget(
                tables, request["funder"], conferences
            )


def derive_hostings(tables: Tables) -> Iterator[tuple]:
    end_dates_by_venue = {}
    for request in filter_requests(tables, "insert", "conference"):
        if not has_nulls(request, "venue_id", "start_date", "end_date"):
            end_dates = end_dates_by_venue.setdefault(
                request["venue_id"], get_hosted_end_dates(tables, request["venue_id"])
            )
            if all(end_date < request["start_date"] for end_date in end_dates):
                yield request["seq"], request["venue_id"], max(end_dates, default=None)
                end_dates.append(request["end_date"])


def ingest_conferences(tables: Tables) -> Iterator[tuple]:
    conferences = list(tables["conferences"])
    end_dates_by_venue = {}
    for request in filter_requests(tables, "insert", "conference"):
        outcome = validate_conference(tables, request, conferences)
        is_hosted = False
        if outcome == "accepted":
            conferences.append(request)
            end_dates = end_dates_by_venue.setdefault(
                request["venue_id"], get_hosted_end_dates(tables, request["venue_id"])
            )
            if is_hosted := all(
                end_date < request["start_date"] for end_date in end_dates
            ):
                end_dates.append(request["end_date"])
        yield request["seq"], outcome, is_hosted


def update_conferences(tables: Tables) -> Iterator[tuple]:
    """Apply conference update requests in order, mutating ``tables`` in place."""
    for request in filter_requests(tables, "update", "conference"):
        outcome = apply_update(tables, request)
        conference = find(tables, "conference", request["conference_id"]) or {}
        yield request["seq"], outcome, *map(conference.get, COST_AND_DATE_COLUMNS)


def apply_deletes(tables: Tables) -> list[tuple]:
    delete_seq_by_row = {}
    for request in filter_requests(tables, "delete", *ENTITIES):
        entity = request["entity"]
        if row := find(tables, entity, request[f"{entity}_id"]):
            for table, deleted_row in find_rows_to_delete(tables, entity, row):
                delete_seq_by_row.setdefault(
                    (table, get_primary_key(table, deleted_row)), request["seq"]
                )
    return [(*row_key, seq) for row_key, seq in delete_seq_by_row.items()]


def apply_key_changes(tables: Tables) -> Iterator[tuple]:
    reserved_keys = set()
    for request in filter_requests(tables, "rekey", *ENTITIES):
        entity = request["entity"]
        old_id = request[f"{entity}_id"]
        new_id = request[f"new_{entity}_id"]
        outcome = validate_key_change(tables, entity, old_id, new_id)
        if outcome == "applied":
            requested_keys = {(entity, "old", old_id), (entity, "new", new_id)}
            outcome = "conflict" if requested_keys & reserved_keys else outcome
            reserved_keys |= requested_keys
        cascaded = (
            find_child_rows(tables, entity, old_id, "rekey", "cascade")
            if outcome == "applied"
            else []
        )
        yield request["seq"], entity, outcome, len(cascaded)


def find_connected_components(
    nodes: Iterable[int], links: Iterable[tuple]
) -> dict[int, frozenset[int]]:
    """Map each node to its connected component, where ``(node, value)`` links connect nodes that share a value."""
    components = {node: frozenset([node]) for node in nodes}
    first_node_by_value = {}
    for node, value in links:
        merged = (
            components[node] | components[first_node_by_value.setdefault(value, node)]
        )
        components.update(dict.fromkeys(merged, merged))
    return components
