"""In-memory reference model that replays the request log sequentially."""

from __future__ import annotations

from plenaria.schema import ENTITIES, PERSON_FIELDS, TABLES
from tests.support import models
from tests.support.models import find, has_nulls, too_long


class ReplayModel:
    """Apply requests to ``tables`` in place. The tables must already satisfy the declared constraints."""

    def __init__(self, tables: models.Tables):
        self.tables = tables
        self.counters = {
            entity: max([0, *(row[f"{entity}_id"] for row in tables[f"{entity}s"])])
            for entity in ("venue", "participant", "conference", "session")
        }

    def run(self) -> list[tuple]:
        outcomes = []
        for request in map(models.typed, self.tables["requests"]):
            verb, entity = request["verb"], request["entity"]
            if entity in self.counters:
                self._count(request, verb, entity)
            handler_name = (
                verb
                if verb in ("delete", "rekey") and entity in ENTITIES
                else f"{verb}_{entity}"
            )
            outcome = (
                getattr(self, handler_name)(request)
                if hasattr(self, handler_name)
                else "unsupported"
            )
            new_id = request[f"{entity}_id"] if outcome == "accepted" else None
            attendee_count = (
                len({pid for pid, _ in self._attendance(request)})
                if outcome == "answered"
                else None
            )
            outcomes.append(
                (request["seq"], verb, entity, outcome, new_id, attendee_count)
            )
        return outcomes

    def insert_venue(self, request: dict) -> str:
        address_cols = ("street", "street_number", "city")
        if has_nulls(request, *address_cols) or too_long(request, street=30, city=30):
            return "invalid"
        if not 1 <= request["street_number"] <= 999:
            return "invalid"
        row = _request_to_row("venues", request)
        if any(
            all(venue[column] == row[column] for column in address_cols)
            for venue in self.tables["venues"]
        ):
            return "duplicate"
        return self._store("venues", request)

    def insert_participant(self, request: dict) -> str:
        return _validate_person(request) or self._store("participants", request)

    def upsert_participant(self, request: dict) -> str:
        if error := (
            "missing"
            if has_nulls(request, "participant_id")
            else _validate_person(request)
        ):
            return error
        if existing_row := find(self.tables, "participant", request["participant_id"]):
            self.tables["participants"].remove(existing_row)
        self._store("participants", request)
        return "applied"

    def insert_conference(self, request: dict) -> str:
        outcome = models.validate_conference(
            self.tables, request, self.tables["conferences"]
        )
        if outcome != "accepted":
            return outcome
        if all(
            end < request["start_date"]
            for end in models.get_hosted_end_dates(self.tables, request["venue_id"])
        ):
            self._store(
                "conference_links", request | {"kind": "hosting", "organizer_id": None}
            )
        return self._store("conferences", request)

    def update_conference(self, request: dict) -> str:
        return models.apply_update(self.tables, request)

    def insert_session(self, request: dict) -> str:
        if has_nulls(request, "session_date", "session_time"):
            return "invalid"
        for parent in ("conference", "coordinator"):
            if not find(self.tables, parent, request[f"{parent}_id"]):
                return f"unknown_{parent}"
        return self._store("sessions", request)

    def delete(self, request: dict) -> str:
        entity = request["entity"]
        if not (row := find(self.tables, entity, request[f"{entity}_id"])):
            return "not_found"
        rows_to_delete = models.find_rows_to_delete(self.tables, entity, row)
        for table, row in rows_to_delete:
            self.tables[table].remove(row)
        return "applied" if rows_to_delete else "blocked"

    def rekey(self, request: dict) -> str:
        entity = request["entity"]
        old_id = request[f"{entity}_id"]
        new_id = request[f"new_{entity}_id"]
        outcome = models.validate_key_change(self.tables, entity, old_id, new_id)
        if outcome == "applied":
            child_rows = [
                row
                for _, row in models.find_child_rows(
                    self.tables, entity, old_id, "rekey", "cascade"
                )
            ]
            for row in (find(self.tables, entity, old_id), *child_rows):
                row[f"{entity}_id"] = new_id
        return outcome

    def presence_participant(self, request: dict) -> str:
        if has_nulls(request, "participant_id", "conference_id", "on_date"):
            return "invalid"
        return (
            "present"
            if (request["participant_id"], request["on_date"])
            in self._attendance(request)
            else "absent"
        )

    def report_conference(self, request: dict) -> str:
        return (
            "answered"
            if find(self.tables, "conference", request["conference_id"])
            else "not_found"
        )

    def _count(self, request: dict, verb: str, entity: str) -> None:
        if verb == "insert":
            request[f"{entity}_id"] = self.counters[entity] = self.counters[entity] + 1
        elif (
            verb == "rekey"
            and (new_id := request[f"new_{entity}_id"]) is not None
            and new_id >= 0
        ):
            self.counters[entity] = max(self.counters[entity], new_id + 1_000_000)
        elif (verb, entity) == ("upsert", "participant"):
            self.counters[entity] = max(
                self.counters[entity], request["participant_id"] or 0
            )

    def _attendance(self, request: dict) -> set[tuple]:
        sessions = [
            row
            for row in self.tables["sessions"]
            if row["conference_id"] == request["conference_id"]
        ]
        session_dates = {row["session_id"]: row["session_date"] for row in sessions}
        admissions = [
            row
            for row in self.tables["admissions"]
            if row["session_id"] in session_dates
        ]
        return {
            (row["participant_id"], session_dates[row["session_id"]])
            for row in admissions
        }

    def _store(self, table: str, request: dict) -> str:
        self.tables[table].append(_request_to_row(table, request))
        return "accepted"


def _request_to_row(table: str, request: dict) -> dict:
    row = {column: request[column] for column in TABLES[table].names}
    string_values = {
        name: value for name, value in row.items() if isinstance(value, str)
    }
    return row | {
        name: value[: 100 if name == "description" else 30]
        for name, value in string_values.items()
    }


def _validate_person(request: dict) -> str | None:
    if request["garbled"].intersection(PERSON_FIELDS):
        return "unreadable"
    if too_long(
        request, first_name=30, last_name=30, email=30, title=30, institution=30
    ):
        return "too_long"
    return (
        "missing"
        if has_nulls(request, "first_name", "last_name", "street_number")
        else None
    )
