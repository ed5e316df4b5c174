"""Tests that streams match batch results regardless of input order, micro-batch boundaries or restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plenaria import Warehouse, open_database
from plenaria.plans.writes.register import refresh_presence_register
from plenaria.sources.warehouse import append
from plenaria.streaming import admissions, participants
from tests.support.tables import request, read_warehouse_rows, write_tables


def test_batches_without_deletes_do_not_rewrite_admissions(spark, tmp_path):
    """Twenty micro-batches trigger compaction of the participants table but add no files to the admissions table."""
    participant_fields = dict(first_name="Ada", last_name="Fen", street_number=1)
    upserts = [
        request(seq, "upsert", "participant", participant_id=seq, **participant_fields)
        for seq in range(20)
    ]
    db = open_database(
        spark,
        write_tables(
            tmp_path / "in",
            requests=upserts,
            admissions=[dict(seq=1, participant_id=1)],
        ),
    )
    for seq in range(20):
        participants.PARTICIPANT_STREAM.absorb(
            db["requests"].filter(F.col("seq") == seq),
            seq,
            db,
            Warehouse(spark, tmp_path),
        )
    assert len(read_warehouse_rows(spark, tmp_path, "participants")) == 20
    assert all(
        path.name.startswith("v1-") for path in (tmp_path / "admissions").iterdir()
    )
