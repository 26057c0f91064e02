"""Encounter upserts: latest arrival wins, re-runs change nothing."""

import datetime as dt

from cohort_engine.operators.upsert import VersionedTable, encounter_winners
from cohort_engine.sources.feeds import ENCOUNTERS
from tests.compare import rows

T1, T2 = dt.datetime(2012, 1, 1), dt.datetime(2012, 1, 5)
MESSAGES = [
    (10, "000000001", "2012-01-01T09:00:00Z", T1),
    (10, "000000001", "2012-01-01T09:00:00Z", T1),
    (10, "000000002", "2012-01-01T10:00:00Z", T2),
    (11, "000000003", "2012-01-02", T1),
    (11, "000000004", "2012-01-02", T1),
    (11, None, "2012-01-03", T1),
    (12, None, None, T1),
]
WANT = {
    (10, "000000002", "2012-01-01T10:00:00Z", T2),
    (11, None, "2012-01-03", T1),
    (12, None, None, T1),
}


def test_upsert_rules_and_idempotence(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "enc"), ENCOUNTERS)
    table.merge(spark.createDataFrame(MESSAGES, ENCOUNTERS), encounter_winners)
    assert {tuple(r) for r in table.current().collect()} == WANT
    table.merge(spark.createDataFrame(MESSAGES[::-1], ENCOUNTERS), encounter_winners)
    assert {tuple(r) for r in table.current().collect()} == WANT


def test_upsert_in_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "enc"), ENCOUNTERS)
    for batch in (MESSAGES[4:], MESSAGES[:2], MESSAGES[2:4], MESSAGES):
        table.merge(spark.createDataFrame(batch, ENCOUNTERS), encounter_winners)
    assert rows(table.current().collect()) == rows(WANT)
    assert table.versions() == [1, 2, 3, 4]
