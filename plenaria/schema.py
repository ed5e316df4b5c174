"""Table schemas and constraints for the conference database.

A *table* is the unit of storage. A *relation* is a set of rows that share constraints: a whole table, or the
rows of one kind in a table that holds two kinds. Audits, loads, deletes and key changes are all driven by these
declarations.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from plenaria.functions.parsing import read_time

AS_OF = date(2024, 1, 1)
"""The default as-of date for jobs. It is fixed so that reruns are reproducible."""

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
UTC_TIME = TimestampNTZType()

ENTITIES = (
    "venue",
    "committee",
    "coordinator",
    "organizer",
    "participant",
    "conference",
    "session",
)
"""The entity types a request can target. Entity ``x`` is stored in table ``xs`` with the id column ``x_id``."""

ENTITY_TABLES = tuple(f"{entity}s" for entity in ENTITIES)

FEEDS = ("agenda", "conference_links", "admissions", "requests", "follow_ups")
"""Tables with at-least-once delivery, whose first column is an offset assigned in arrival order."""

PERSON_FIELDS = (
    "first_name",
    "street_number",
    "last_name",
    "email",
    "title",
    "institution",
    "birth_date",
)
PAYLOAD_FIELDS = (
    *("street", "street_number", "city"),
    *("first_name", "last_name", "email", "title", "institution", "birth_date"),
    *("sponsor", "description", "funder", "cost", "start_date", "end_date"),
    *("session_date", "session_time", "on_date"),
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_CONTACT_COLUMNS = dict(
    first_name=TEXT,
    street_number=INT,
    last_name=TEXT,
    email=TEXT,
    title=TEXT,
    institution=TEXT,
)

# Parent tables come before their children. The first column of each table is its id column.
TABLES = {
    "venues": _build_schema(venue_id=ID, street=TEXT, street_number=INT, city=TEXT),
    "committees": _build_schema(
        committee_id=ID, committee_type=TEXT, committee_name=TEXT
    ),
    "coordinators": _build_schema(
        coordinator_id=ID, first_name=TEXT, last_name=TEXT, birth_date=DATE
    ),
    "participants": _build_schema(
        participant_id=ID, **_CONTACT_COLUMNS, birth_date=DATE
    ),
    "organizers": _build_schema(organizer_id=ID, **_CONTACT_COLUMNS, committee_id=ID),
    "funders": _build_schema(funder=TEXT, budget=INT),
    "conferences": _build_schema(
        conference_id=ID,
        sponsor=TEXT,
        description=TEXT,
        funder=TEXT,
        cost=INT,
        start_date=DATE,
        end_date=DATE,
        venue_id=ID,
    ),
    "sessions": _build_schema(
        session_id=ID,
        session_date=DATE,
        session_time=TEXT,
        conference_id=ID,
        coordinator_id=ID,
    ),
    "agenda": _build_schema(
        entry_id=ID,
        kind=TEXT,
        session_id=ID,
        description=TEXT,
        cost=INT,
        social_flag=TEXT,
        break_flag=TEXT,
    ),
    "conference_links": _build_schema(
        seq=ID, kind=TEXT, conference_id=ID, organizer_id=ID, venue_id=ID
    ),
    "admissions": _build_schema(
        seq=ID,
        session_id=ID,
        participant_id=ID,
        participant_flag=TEXT,
        keynote_flag=TEXT,
        admitted_at=UTC_TIME,
    ),
    "requests": _build_schema(
        seq=ID,
        sent_at=UTC_TIME,
        verb=TEXT,
        entity=TEXT,
        **{f"{entity}_id": ID for entity in ENTITIES},
        **{f"new_{entity}_id": ID for entity in ENTITIES},
        payload=_build_schema(**dict.fromkeys(PAYLOAD_FIELDS, TEXT)),
    ),
}

# A second request log, required only by the jobs that apply it. A follow-up references a row by id or by its insert's seq.
SCHEMAS = TABLES | {
    "follow_ups": _build_schema(
        seq=ID,
        verb=TEXT,
        entity=TEXT,
        **{f"{entity}_id": ID for entity in ENTITIES},
        **{f"{entity}_seq": ID for entity in ENTITIES},
        fields=ArrayType(_build_schema(name=TEXT, value=TEXT)),
    )
}


def id_column(table: str) -> str:
    """Return the name of the id column of ``table``."""
    return SCHEMAS[table].names[0]


@dataclass(frozen=True)
class Check:
    """A check constraint on one column. The predicate takes the value and the as-of date. Null values pass."""

    table: str
    column: str
    holds: Callable[[Column, date], Column]


CHECKS = {
    "street_length": Check(
        "venues", "street", lambda street, _: F.length(street) <= 30
    ),
    "street_number_positive": Check(
        "venues", "street_number", lambda number, _: number > 0
    ),
    "street_number_range": Check(
        "venues", "street_number", lambda number, _: number.between(1, 999)
    ),
    "committee_type": Check(
        "committees",
        "committee_type",
        lambda committee_type, _: committee_type.isin("sc", "lo"),
    ),
    "birth_date": Check(
        "coordinators",
        "birth_date",
        lambda birth_date, as_of: birth_date <= F.lit(as_of),
    ),
    "cost_non_negative": Check("conferences", "cost", lambda cost, _: cost >= 0),
    "session_time": Check(
        "sessions", "session_time", lambda time, _: read_time(time).isNotNull()
    ),
}

CASCADE, RESTRICT = "cascade", "restrict"


@dataclass(frozen=True)
class ForeignKey:
    """A reference to a parent table's id, with the referential actions for deletes and key changes."""

    parent: str
    on_delete: str
    on_rekey: str

    @property
    def column(self) -> str:
        return id_column(self.parent)


@dataclass(frozen=True)
class Relation:
    """The constraints on all rows of ``table``, or only on those of one ``kind``."""

    table: str
    kind: str | None = None
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    checks: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def applies(self) -> Column:
        """A predicate that matches the table rows belonging to this relation."""
        return F.lit(True) if self.kind is None else F.col("kind") == self.kind


_CONTACT_WIDTHS = dict.fromkeys(
    ("first_name", "last_name", "email", "title", "institution"), 30
)

RELATIONS = {
    # The length limit and the range check imply the other two venue checks, so those are used only in audits.
    "venues": Relation(
        "venues",
        required=("street", "street_number", "city"),
        widths={"street": 30, "city": 30},
        checks=("street_number_range",),
        key=("street", "street_number", "city"),
    ),
    "committees": Relation(
        "committees",
        required=("committee_type", "committee_name"),
        widths={"committee_type": 2, "committee_name": 30},
        checks=("committee_type",),
    ),
    "coordinators": Relation(
        "coordinators",
        required=("first_name", "last_name", "birth_date"),
        widths={"first_name": 30, "last_name": 30},
        checks=("birth_date",),
    ),
    "participants": Relation(
        "participants",
        required=("first_name", "street_number", "last_name"),
        widths=_CONTACT_WIDTHS,
    ),
    "organizers": Relation(
        "organizers",
        required=("first_name", "street_number", "last_name", "committee_id"),
        widths=_CONTACT_WIDTHS,
        foreign_keys=(ForeignKey("committees", RESTRICT, RESTRICT),),
    ),
    "conferences": Relation(
        "conferences",
        required=(
            "description",
            "funder",
            "cost",
            "start_date",
            "end_date",
            "venue_id",
        ),
        widths={"sponsor": 30, "description": 100, "funder": 30},
        checks=("cost_non_negative",),
        foreign_keys=(ForeignKey("venues", RESTRICT, RESTRICT),),
    ),
    "sessions": Relation(
        "sessions",
        required=("session_date", "session_time", "conference_id", "coordinator_id"),
        checks=("session_time",),
        foreign_keys=(
            ForeignKey("conferences", CASCADE, RESTRICT),
            ForeignKey("coordinators", CASCADE, CASCADE),
        ),
    ),
    "talks": Relation(
        "agenda",
        kind="talk",
        required=("session_id", "description"),
        widths={"description": 100, "social_flag": 2, "break_flag": 2},
        foreign_keys=(ForeignKey("sessions", RESTRICT, RESTRICT),),
    ),
    "extras": Relation(
        "agenda",
        kind="extra",
        required=("session_id", "description"),
        widths={"description": 30, "social_flag": 2, "break_flag": 2},
        foreign_keys=(ForeignKey("sessions", RESTRICT, RESTRICT),),
    ),
    "assignments": Relation(
        "conference_links",
        kind="assignment",
        required=("conference_id", "organizer_id"),
        key=("conference_id", "organizer_id"),
        foreign_keys=(
            ForeignKey("conferences", RESTRICT, RESTRICT),
            ForeignKey("organizers", CASCADE, CASCADE),
        ),
    ),
    "hostings": Relation(
        "conference_links",
        kind="hosting",
        required=("conference_id", "venue_id"),
        key=("conference_id", "venue_id"),
        foreign_keys=(
            ForeignKey("conferences", CASCADE, CASCADE),
            ForeignKey("venues", RESTRICT, RESTRICT),
        ),
    ),
    "admissions": Relation(
        "admissions",
        required=("session_id", "participant_id", "participant_flag", "keynote_flag"),
        widths={"participant_flag": 2, "keynote_flag": 2},
        key=("session_id", "participant_id"),
        foreign_keys=(
            ForeignKey("sessions", RESTRICT, RESTRICT),
            ForeignKey("participants", CASCADE, CASCADE),
        ),
    ),
}

CONSTRAINED_TABLES = tuple(
    dict.fromkeys(relation.table for relation in RELATIONS.values())
)
"""The tables that have declared constraints, parents first."""


def get_relations(table: str) -> list[Relation]:
    """Return the relations stored in ``table``."""
    return [relation for relation in RELATIONS.values() if relation.table == table]


def get_parent_tables(table: str) -> list[str]:
    """Return the tables referenced by the foreign keys of ``table``."""
    return list(
        dict.fromkeys(
            fk.parent
            for relation in get_relations(table)
            for fk in relation.foreign_keys
        )
    )


def get_child_relations(table: str) -> list[tuple[str, ForeignKey]]:
    """Return a (relation name, foreign key) pair for each foreign key that references ``table``."""
    return [
        (name, fk)
        for name, relation in RELATIONS.items()
        for fk in relation.foreign_keys
        if fk.parent == table
    ]
