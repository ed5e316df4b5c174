"""Generate a small random database with data quality issues. All names, addresses and malformed text are synthetic.

Ids, dates and names are drawn from narrow ranges to force collisions. The data includes frequent nulls, duplicate rows
and keys, orphans, reversed and very long date ranges, negative and huge ids and costs, and text at and over its max length.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from plenaria.schema import ENTITIES
from tests.support.tables import day, follow_up, request, write_tables

_ENTITY_ROW_COUNTS = dict(
    venue=16,
    committee=12,
    coordinator=14,
    organizer=16,
    participant=30,
    conference=36,
    session=50,
)
_NAMES = [
    "Ada",
    "ada ",
    " ADA",
    "Bèa",
    "BÈA",
    "Дима",
    "d'Oro",
    "Eli",
    "Fen",
    "Gus",
    "Hal",
    "Ivo",
]
_NAMES += ["x" * 30, "y" * 29 + "   "]
_EDGE_CASE_TEXT = [
    "",
    "  ",
    "z" * 31,
    "🌱" * 30,
    "line\nbreak",
    "w" * 30 + "\t",
    " " + "v" * 30,
]
_STREETS = [
    "Elm Row",
    "elm  row ",
    "Elm Rows",
    "Elm Raw",
    "lm Row",
    "Èlm Row",
    "Elm R🌱w",
]
_STREETS += ["Oak Way", "Oak Way" + " " * 30]
_FUNDERS = [
    "Alpha",
    "Beta",
    "Gamma",
    "Delta",
    "alpha",
    "",
    "Pad".ljust(30),
    "Pad".ljust(33),
    "Unlisted",
]
_FLAGS = ["S", "Si", "Sì", "SÌ", "si", "No", "NO", "N"]
_EDGE_CASE_FLAGS = ["", "Si ", " S", "yes", "Sì", "S   "]
_EDGE_CASE_NUMBERS = [
    "",
    "12.5",
    "1e3",
    "2147483648",
    "-2147483648",
    "+7",
    " 007 ",
    "7\n",
    "٣",
    "-5",
    "0",
    "1000",
]
_EDGE_CASE_DATES = [
    "",
    "2024-03",
    "2023-02-29",
    "0000-01-01",
    " 2024-03-05 ",
    "2024-3-5",
    "2024-03-05T10",
    "2024-03-05\n",
]
_TIMES = ["09:30", "09:30:00", " 09:30 ", "14:00:05"]
_EDGE_CASE_TIMES = ["", "24:00", "9:30", "10:61:00", "23:59:60", "09:30\n"]
_WORDS = "graph lattice proof sonnet verse rhyme enzyme cell".split()

# Violations that random generation may miss: a duplicate address, a future birth date, a negative cost, a session on a
# conference's start date, and a talk that exceeds a funder's budget.
_FIXED_ROWS = {
    "venues": [
        dict(venue_id=venue_id, street="Ash Lane", street_number=3, city="Brill")
        for venue_id in (500, 501)
    ],
    "coordinators": [
        dict(
            coordinator_id=500,
            first_name="Ivo",
            last_name="Hal",
            birth_date=date(2030, 1, 1),
        )
    ],
    "conferences": [
        dict(
            conference_id=500,
            funder="Tight",
            cost=-1,
            start_date=day(1),
            end_date=day(2),
            venue_id=500,
        )
    ],
    "sessions": [
        dict(
            session_id=499 + day_number, conference_id=500, session_date=day(day_number)
        )
        for day_number in (1, 2)
    ],
    "conference_links": [
        dict(seq=2**45, kind="hosting", conference_id=500, venue_id=500)
    ],
    "funders": [dict(funder="Tight", budget=10)],
    "agenda": [
        dict(entry_id=2**45, kind="talk", session_id=500, description="proof", cost=12)
    ],
}
_PARENT_ENTITIES = dict(
    talk=["session"],
    extra=["session"],
    admission=["session", "participant"],
    assignment=["conference", "organizer"],
    hosting=["conference", "venue"],
)


def write_messy_tables(folder: Path, seed: int = 1, n_requests: int = 700) -> Path:
    return write_tables(folder, **_MessyDataGenerator(seed).tables(n_requests))


class _MessyDataGenerator(random.Random):
    def tables(self, n_requests: int) -> dict[str, list[dict]]:
        self.ids = {
            entity: [*self.sample(range(-2, size + 4), size - 1), 2**43 + 1]
            for entity, size in _ENTITY_ROW_COUNTS.items()
        }
        row_factories = {entity: getattr(self, entity) for entity in ENTITIES}
        tables = {
            f"{e}s": [{f"{e}_id": row_id, **make_row()} for row_id in self.ids[e]]
            for e, make_row in row_factories.items()
        }
        budgets = [900, 1500, 2**31 - 1, None, -5, 400, 500, 150]
        tables["funders"] = [
            {"funder": name, "budget": budget}
            for name, budget in zip(_FUNDERS, budgets)
        ]
        tables["agenda"] = self.feed(70, self.entry)
        tables["conference_links"] = self.feed(110, self.link)
        tables["admissions"] = self.feed(420, self.admission)
        self.sessions = {row["session_id"]: row for row in tables["sessions"]}
        self.admissions = tables["admissions"]
        tables["requests"] = self.feed(n_requests, self.request)
        self.inserted = {entity: [] for entity in ENTITIES}
        tables["follow_ups"] = self.feed(n_requests, self.follow_up)
        for table, rows in _FIXED_ROWS.items():
            tables[table] += rows
        return tables

    def mostly(self, value, edge_cases=()):
        """Return ``value``, occasionally replacing it with null or one of ``edge_cases``."""
        return (
            value
            if self.random() > (0.09 if edge_cases else 0.03)
            else self.choice([None, *edge_cases])
        )

    def pointer(self, entity: str, fraction: float = 1.0) -> int | None:
        """Sample a foreign key from the first ``fraction`` of the entity's ids. The first id is a hot key."""
        ids = self.ids[entity][: int(fraction * _ENTITY_ROW_COUNTS[entity])]
        return self.mostly(
            ids[0] if self.random() < 0.2 else self.choice(ids), [999, 2**43 + 2]
        )

    def feed(self, size: int, make_row) -> list[dict]:
        """Generate shuffled rows, including duplicates, with sequence numbers spanning several orders of magnitude."""
        seqs = sorted(
            {
                self.randrange(self.choice([2000, 2**23, 2**44])) - 10
                for _ in range(size)
            }
        )
        rows = [make_row(seq) for seq in seqs]
        rows += self.choices(rows, k=size // 10)
        self.shuffle(rows)
        return rows

    def name(self) -> str | None:
        return (
            self.choice(_NAMES)
            if self.random() > 0.04
            else self.choice([None, *_EDGE_CASE_TEXT])
        )

    def birth(self) -> date | None:
        edge_cases = [
            date(2024, 1, 1),
            date(2024, 1, 2),
            date(2025, 1, 1),
            date(2026, 6, 1),
            date(1, 1, 1),
        ]
        return self.mostly(
            self.choice([date(2000, 2, 29), date(1990, 1, 1), date(1990, 1, 2)]),
            edge_cases,
        )

    def stay(self) -> dict:
        start = self.randint(-20, 70)
        duration = (
            self.choice([0, 0, 1, 1, 2, 2, 3, 4, 6, -1, -3, 40])
            if self.random() > 0.01
            else 9000
        )
        return {
            "start_date": self.mostly(day(start)),
            "end_date": self.mostly(day(start + duration)),
        }

    def moment(self) -> datetime | None:
        offset = timedelta(
            hours=12 * self.randint(-30, 30), microseconds=self.choice([0, 0, 1, -1])
        )
        return self.mostly(datetime(self.choice([2022, 2024, 2024]), 3, 10) + offset)

    def venue(self) -> dict:
        return {
            "street": self.mostly(self.choice(_STREETS), _EDGE_CASE_TEXT),
            "street_number": self.mostly(self.choice([1, 7, 999]), [0, -3, 1000]),
            "city": self.mostly(
                self.choice(["Arden", "Arden", " arden", "Brill"]), _EDGE_CASE_TEXT
            ),
        }

    def committee(self) -> dict:
        committee_type = self.choice(["sc", "lo"] * 4 + ["SC", "sc ", "sci", None])
        return {"committee_type": committee_type, "committee_name": self.name()}

    def coordinator(self) -> dict:
        return {
            "first_name": self.name(),
            "last_name": self.name(),
            "birth_date": self.birth(),
        }

    def contact(self) -> dict:
        email = self.choice(
            [
                None,
                "",
                f"p{self.randrange(25)}@example.test",
                f" P{self.randrange(25)}@example.test",
            ]
        )
        names = {
            column: self.name()
            for column in ("first_name", "last_name", "title", "institution")
        }
        return {
            **names,
            "street_number": self.mostly(self.randint(-1, 1200)),
            "email": email,
        }

    def organizer(self) -> dict:
        return {**self.contact(), "committee_id": self.pointer("committee", 0.8)}

    def participant(self) -> dict:
        return {**self.contact(), "birth_date": self.birth()}

    def conference(self) -> dict:
        return {
            "sponsor": self.name(),
            "description": self.mostly("A meeting", ["d" * 100 + " ", "d" * 101]),
            "funder": self.mostly(self.choice(_FUNDERS + _FUNDERS[:2])),
            "cost": self.mostly(
                self.choice([0, 1, 10, 25, 60, 100, 150, 300]), [-20, 2**31 - 1]
            ),
            "venue_id": self.pointer("venue", 0.6),
            **self.stay(),
        }

    def session(self) -> dict:
        return {
            "session_date": self.mostly(
                day(self.choice([1, 1, 2, 3, self.randint(-20, 70), -400, -800]))
            ),
            "session_time": self.mostly(self.choice(_TIMES), _EDGE_CASE_TIMES),
            "conference_id": self.pointer("conference", 0.8),
            "coordinator_id": self.pointer("coordinator"),
        }

    def flag(self) -> str | None:
        return self.mostly(self.choice(_FLAGS), _EDGE_CASE_FLAGS)

    def entry(self, entry_id: int) -> dict:
        return {
            "entry_id": entry_id,
            "kind": self.choice(["talk"] * 6 + ["extra"] * 4 + ["poster"]),
            "session_id": self.pointer("session", 0.25),
            "description": self.mostly(
                " ".join(self.choices(_WORDS, k=self.randint(1, 6))),
                ["42", "Long " * 900],
            ),
            "cost": self.mostly(self.randint(-40, 200), [2**31 - 1]),
            "social_flag": self.flag(),
            "break_flag": self.flag(),
        }

    def link(self, seq: int) -> dict:
        kind = self.choice(["assignment"] * 5 + ["hosting"] * 6 + ["sponsoring"])
        return {
            "seq": seq,
            "kind": kind,
            "conference_id": self.pointer(
                "conference", 0.35 if kind == "assignment" else 1
            ),
            "organizer_id": self.pointer("organizer", 0.8),
            "venue_id": self.pointer("venue", 0.7),
        }

    def admission(self, seq: int) -> dict:
        return {
            "seq": seq,
            "session_id": self.pointer("session", 0.3 if self.random() < 0.93 else 0.8),
            "participant_id": self.pointer("participant", 0.9),
            "participant_flag": self.flag(),
            "keynote_flag": self.flag(),
            "admitted_at": self.moment(),
        }

    def named(self, entity: str) -> int | None:
        """Sample an id for a request, either from the existing ids or from the small pool that key changes reuse."""
        return self.pointer(entity) if self.random() < 0.8 else self.randint(100, 103)

    def typed_in(self, values: dict) -> dict:
        """Simulate user input: resample the ids in ``values`` and inject nulls and malformed numbers and dates."""
        edge_cases_by_type = {int: _EDGE_CASE_NUMBERS, date: _EDGE_CASE_DATES}
        return {
            column: (
                self.named(column.removesuffix("_id"))
                if column.endswith("_id")
                else self.mostly(value, edge_cases_by_type.get(type(value), ()))
            )
            for column, value in values.items()
        }

    def request(self, seq: int) -> dict:
        verb_weights = dict(
            insert=42,
            upsert=9,
            update=13,
            delete=11,
            rekey=14,
            presence=8,
            report=4,
            ping=1,
        )
        (verb,) = self.choices(list(verb_weights), verb_weights.values())
        entity = "participant" if verb in ("upsert", "presence") else "conference"
        if verb == "insert":
            entity = self.choice(
                ["conference"] * 10
                + ["venue", "session"] * 3
                + ["participant"] * 2
                + ["committee"]
            )
            values = (
                {} if entity == "committee" else self.typed_in(getattr(self, entity)())
            )
        elif verb == "upsert":
            values = self.typed_in({"participant_id": None, **self.participant()})
        elif verb == "update":
            updates = {"cost": self.randint(0, 200), **self.stay()}
            values = self.typed_in(
                {
                    "conference_id": None,
                    **{k: v for k, v in updates.items() if self.random() < 0.7},
                }
            )
        elif verb == "presence":
            admission = self.choice(self.admissions)
            session = self.sessions.get(admission["session_id"]) or self.session()
            values = {
                "participant_id": admission["participant_id"],
                "conference_id": session["conference_id"],
            }
            values |= self.typed_in(
                {"on_date": self.choice([session["session_date"]] * 3 + [day(2)])}
            )
        elif verb in ("delete", "rekey"):
            entity = self.choice(ENTITIES + ("conference", "session", "funder"))
            values = {
                f"{prefix}{name}_id": self.named(name)
                for name in ENTITIES
                for prefix in ("", "new_")
            }
            values |= {
                f"new_{name}_id": self.randint(100, 103)
                for name in ENTITIES
                if self.random() < 0.6
            }
        else:
            values = {"conference_id": self.named("conference")}
        return request(seq, verb, entity, sent_at=self.moment(), **values)

    def follow_up(self, seq: int) -> dict:
        verb, entity = self.choice(
            [("move", "conference")] * 4
            + [("insert", name) for name in (*ENTITIES, *_PARENT_ENTITIES)]
        )
        if verb == "move":
            values = {
                "conference_id": None,
                "venue_id": None,
                **(self.stay() if self.random() < 0.6 else {}),
            }
        elif entity in ENTITIES:
            values = getattr(self, entity)()
        else:
            values = dict.fromkeys(
                f"{parent}_id" for parent in _PARENT_ENTITIES[entity]
            )
            fields_by_entity = dict(
                talk="description cost",
                extra="description cost social_flag",
                admission="participant_flag keynote_flag",
            )
            candidate_values = self.entry(seq) | self.admission(seq)
            values |= {
                name: candidate_values[name]
                for name in fields_by_entity.get(entity, "").split()
            }
        values = self.typed_in(values)
        for parent, insert_seqs in self.inserted.items():
            if f"{parent}_id" in values and self.random() < (
                0.05 if verb == "move" else 0.5
            ):
                seq_ref = {
                    f"{parent}_seq": self.choice(
                        [*insert_seqs[-4:], seq, *self.inserted["committee"][-1:]]
                    )
                }
                values |= self.choice(
                    [
                        seq_ref,
                        seq_ref,
                        {f"{parent}_id": 2**43 + len(insert_seqs) + self.randint(0, 3)},
                    ]
                )
        if verb == "insert" and entity in ENTITIES:
            self.inserted[entity].append(seq)
        row = follow_up(
            seq, verb, entity if self.random() > 0.01 else "funder", **values
        )
        invalid_field = self.choice(
            [
                None,
                dict(name=None, value=""),
                dict(name="Cost", value="1"),
                *row["fields"][:1],
            ]
        )
        return row | {
            "fields": self.mostly(row["fields"], [[*row["fields"], invalid_field]])
        }
