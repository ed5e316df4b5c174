"""Row-by-row reference models for inserts by name, conference moves and talk charges. They mutate the in-memory tables."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from itertools import count

from plenaria.schema import TABLES
from tests.support.models import (
    Tables,
    clashes,
    find,
    get_primary_key,
    has_nulls,
    read,
    too_long,
)

_PERSON_FIELD_SPEC = (
    "first_name!30 last_name!30 street_number! email:30 title:30 institution:30"
)

# Entity -> (table, parent entities, fields, unique key). A field is its name, "!" if required or ":" if optional, and any max length.
INSERT_SPECS = {
    "venue": (
        "venues",
        "",
        "street!30 street_number! city!30",
        "street street_number city",
    ),
    "committee": ("committees", "", "committee_type!2 committee_name!30", ""),
    "coordinator": ("coordinators", "", "first_name!30 last_name!30 birth_date!", ""),
    "organizer": ("organizers", "committee", _PERSON_FIELD_SPEC, ""),
    "participant": ("participants", "", f"{_PERSON_FIELD_SPEC} birth_date:", ""),
    "conference": (
        "conferences",
        "venue",
        "sponsor:30 description!100 funder!30 cost! start_date! end_date!",
        "",
    ),
    "session": (
        "sessions",
        "conference coordinator",
        "session_date! session_time!",
        "",
    ),
    "talk": ("agenda", "session", "description!100 cost:", ""),
    "extra": (
        "agenda",
        "session",
        "description!30 cost: social_flag:2 break_flag:2",
        "",
    ),
    "admission": (
        "admissions",
        "session participant",
        "participant_flag!2 keynote_flag!2",
        "session_id participant_id",
    ),
    "assignment": (
        "conference_links",
        "conference organizer",
        "",
        "kind conference_id organizer_id",
    ),
    "hosting": (
        "conference_links",
        "conference venue",
        "",
        "kind conference_id venue_id",
    ),
}
_CHECK_CONSTRAINTS = {
    "venue": lambda row: 1 <= row["street_number"] <= 999,
    "committee": lambda row: row["committee_type"] in ("sc", "lo"),
    "coordinator": lambda row: row["birth_date"] <= date(2024, 1, 1),
    "conference": lambda row: row["cost"] >= 0,
}


def parse_text_fields(follow_up: dict, allowed_names) -> dict[str, str] | None:
    """Return the non-null raw values by field name, or ``None`` if any field entry is null, unknown or duplicated."""
    fields = follow_up["fields"] or []
    raw_values = {
        field["name"]: field["value"]
        for field in fields
        if field and field["name"] in allowed_names
    }
    return (
        {name: text for name, text in raw_values.items() if text is not None}
        if len(raw_values) == len(fields)
        else None
    )


def insert_by_name(tables: Tables) -> Iterator[tuple]:
    auto_increment_tables = set(TABLES) - {"admissions", "conference_links", "funders"}
    id_sequences = {
        table: count(
            max((get_primary_key(table, row) for row in tables[table]), default=0) + 1
        )
        for table in auto_increment_tables
    }
    generated_ids = {}

    def insert(
        follow_up: dict,
        entity: str,
        table: str,
        parents: str,
        field_spec: str,
        unique_key: str,
    ) -> str:
        row = dict.fromkeys(TABLES[table].names) | {"kind": entity}
        row_id = row[TABLES[table].names[0]] = (
            next(id_sequences[table]) if table in id_sequences else None
        )
        widths = dict(
            field.replace("!", ":").split(":") for field in field_spec.split()
        )
        if (raw_values := parse_text_fields(follow_up, widths)) is None:
            return "malformed"
        row |= {name: read(name, text) for name, text in raw_values.items()}
        widths = {
            name: int(width)
            for name, width in widths.items()
            if width and name in raw_values
        }
        required = [field.split("!")[0] for field in field_spec.split() if "!" in field]
        if has_nulls(row, *raw_values, *required) or too_long(row, **widths):
            return "invalid"
        row |= {name: row[name][:width] for name, width in widths.items()}
        if entity in _CHECK_CONSTRAINTS and not _CHECK_CONSTRAINTS[entity](row):
            return "invalid"
        for parent in parents.split():
            parent_seq = follow_up[f"{parent}_seq"]
            row[f"{parent}_id"] = (
                follow_up[f"{parent}_id"]
                if parent_seq is None
                else generated_ids.get((parent, parent_seq))
            )
            if not find(tables, parent, row[f"{parent}_id"]):
                return "orphan"
        if unique_key and any(
            all(existing[column] == row[column] for column in unique_key.split())
            for existing in tables[table]
        ):
            return "duplicate"
        tables[table].append(row)
        generated_ids[entity, follow_up["seq"]] = row_id
        return "accepted"

    for follow_up in tables["follow_ups"]:
        if follow_up["verb"] == "insert":
            seq, entity = follow_up["seq"], follow_up["entity"]
            outcome = (
                insert(follow_up, entity, *INSERT_SPECS[entity])
                if entity in INSERT_SPECS
                else "malformed"
            )
            yield seq, outcome, generated_ids.get((entity, seq))


def move_conferences(tables: Tables) -> Iterator[tuple]:
    date_columns = ("start_date", "end_date")
    for move in tables["follow_ups"]:
        if (move["verb"], move["entity"]) != ("move", "conference"):
            continue
        conference = move["conference_seq"] is None and find(
            tables, "conference", move["conference_id"]
        )
        if not conference:
            yield move["seq"], "not_found", None, None, None
            continue
        raw_values = parse_text_fields(move, date_columns)
        updated = conference | {
            name: read(name, text) for name, text in (raw_values or {}).items()
        }
        updated["venue_id"] = move["venue_id"] if move["venue_seq"] is None else None
        if raw_values is None or has_nulls(updated, *date_columns):
            outcome = "invalid"
        elif not find(tables, "venue", updated["venue_id"]):
            outcome = "unknown_venue"
        elif clashes(
            updated,
            (other for other in tables["conferences"] if other is not conference),
        ):
            outcome = "venue_clash"
        else:
            outcome = "applied"
            conference.update(updated)
        yield move["seq"], outcome, *map(conference.get, ("venue_id", *date_columns))


def insert_talks(tables: Tables) -> Iterator[tuple]:
    for talk in (entry for entry in tables["agenda"] if entry["kind"] == "talk"):
        if has_nulls(talk, "description") or too_long(talk, description=100):
            yield talk["entry_id"], "invalid", None, None
        elif not (session := find(tables, "session", talk["session_id"])):
            yield talk["entry_id"], "unknown_session", None, None
        elif not (conference := find(tables, "conference", session["conference_id"])):
            yield talk["entry_id"], "unknown_conference", None, None
        else:
            if (
                cost_in_range := conference["cost"] is not None
                and 0 <= conference["cost"] + (talk["cost"] or 0) < 2**31
            ):
                conference["cost"] += talk["cost"] or 0
            yield talk["entry_id"], (
                "accepted" if cost_in_range else "cost_rule"
            ), conference["conference_id"], conference["cost"]
