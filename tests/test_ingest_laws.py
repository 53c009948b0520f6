"""Laws of the ingest and merge jobs on the real tables."""

from __future__ import annotations

from blotter.operators import cleaning, messages
from blotter.plans import ingest
from blotter.schema import CLEAN_COLUMNS
from blotter.sources import tables
from tests.conftest import data_dir
from tests.helpers import raw_rows


def rows(df):
    return sorted(map(tuple, df.select(*CLEAN_COLUMNS).collect()), key=str)


def test_merge_twice_changes_nothing(spark):
    folder = data_dir("odd")
    history = tables.incident_reports(spark, folder)
    new_raw = messages.decode_messages(tables.incident_messages(spark, folder))
    once = ingest.merge_winners(cleaning.winning_copies(history), new_raw).cache()
    twice = ingest.merge_winners(once, new_raw)
    full = cleaning.clean_incidents(history.unionByName(new_raw))
    assert rows(cleaning.typed_incidents(once)) == rows(cleaning.typed_incidents(twice)) == rows(full)


def test_later_backlogs_keep_what_earlier_ones_brought(spark):
    history = raw_rows(spark, [{"id": "1"}])
    first = raw_rows(spark, [{"id": "8"}, {"id": "9", "description": "later in order"}])
    second = raw_rows(spark, [{"id": "8", "latitude": None}, {"id": "9", "description": "earlier in order"}])
    merged = cleaning.winning_copies(history)
    for backlog in (first, second):
        merged = ingest.merge_winners(merged, backlog)
    everything = history.unionByName(first).unionByName(second)
    assert rows(cleaning.typed_incidents(merged)) == rows(cleaning.clean_incidents(everything))
    assert {r.id: r.description for r in merged.collect()} == {"1": "k", "8": "k", "9": "later in order"}


def test_csv_history_gives_the_same_clean_table(spark):
    folder = data_dir("odd")
    assert rows(ingest.clean_csv_history(spark, folder)) == rows(ingest.ingest_and_clean(spark, folder))


def test_ingesting_twice_before_cleaning_is_harmless(spark):
    folder = data_dir("sf0.001")
    history = tables.incident_reports(spark, folder)
    decoded = messages.decode_messages(tables.incident_messages(spark, folder))
    once = cleaning.clean_incidents(history.unionByName(decoded))
    twice = cleaning.clean_incidents(history.unionByName(decoded).unionByName(decoded))
    assert rows(once) == rows(twice)


def test_stored_upsert_matches_ingest_and_clean(spark):
    folder = data_dir("sf0.001")
    assert rows(ingest.upsert_clean_incidents(spark, folder)) == rows(ingest.ingest_and_clean(spark, folder))


def test_merge_leaves_untouched_winners_in_place(spark):
    history = raw_rows(spark, [{"id": str(i), "block": "a"} for i in range(50)] + [{"id": None, "block": "a"}])
    new = raw_rows(spark, [{"id": "7", "block": "b"}, {"id": "99", "block": "b"}, {"id": None, "block": "b"}])
    merged = ingest.merge_winners(history, new)
    # Whole rows of the history are not exchanged to find the few that change.
    assert "LeftAnti, BuildRight" in merged._jdf.queryExecution().executedPlan().toString()
    rows = [(r.id, r.block) for r in merged.collect()]
    assert len(rows) == 52 and {i for i, block in rows if block == "b"} == {"7", "99", None}
