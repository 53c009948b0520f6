"""Count reports brought up to date over several backlogs, and after an interruption, against a full recount."""

from __future__ import annotations

import random

import pytest

from blotter.operators import cleaning, proximity, report_set
from blotter.plans import batch, refresh, updates
from blotter.sources import files, versioned
from tests.conftest import data_dir
from tests.helpers import raw_rows, station_rows


def backlog(draw, size):
    """Made-up incidents; some ids come again with other values, some copies have no position."""
    return [
        {
            "id": draw.choice([None, *map(str, range(60))]), "date": f"2020-0{draw.randint(1, 3)}-01 00:00:00", "year": draw.choice(["2020", "2021", None]),
            "district": draw.choice(["1.0", "2", "x"]), "beat": "1", "community_area": "1", "latitude": draw.choice(["41.8", "41.801", "", None]),
            "longitude": "-87.6", "case_number": str(draw.randint(0, 9)),
        }
        for _ in range(size)
    ]


def documents(counts):
    return {(r.report_set, r.year, r.month, r.district, r.band, r.community_area): r.crimes_count for r in counts.collect()}


def test_counts_equal_a_recount_after_each_backlog(spark, scratch):
    draw = random.Random(1)
    stations = proximity.station_points(station_rows(spark, [("1", "41.8", "-87.6")]))
    rows, before = [], {}
    for size in (40, 30, 1, 50):
        new = backlog(draw, size)
        rows += new
        version = updates.apply_rows(spark, raw_rows(spark, new), stations, scratch)
        counts = spark.read.parquet(f"{version}/counts")
        expected = documents(report_set.report_counts(cleaning.clean_incidents(raw_rows(spark, rows)), stations))
        assert documents(counts.where("crimes_count <> 0")) == expected
        assert documents(counts.drop("crimes_count").withColumnRenamed("crimes_before", "crimes_count").where("crimes_count <> 0")) == before
        before = expected


def test_backlog_is_read_once_and_the_history_is_not_exchanged(spark, scratch, monkeypatch):
    stations = proximity.station_points(station_rows(spark, [("1", "41.8", "-87.6")]))
    first = [{"id": i, "block": "b"} for i in (None, "1", "1", "2", "3")]
    version = updates.apply_rows(spark, raw_rows(spark, first), stations, f"{scratch}/state")
    # One copy wins over the stored one, one loses, one equals it, and one id is new.
    second = [{"id": None, "block": "c"}, {"id": "1", "block": "a"}, {"id": "2", "block": "b"}, {"id": "4", "block": "b"}, {"id": "4", "block": "b"}]
    raw_rows(spark, second).write.parquet(f"{scratch}/backlog")
    backlog = spark.read.parquet(f"{scratch}/backlog")
    plans, store = {}, updates.stored

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, label)

    monkeypatch.setattr(updates, "stored", watched)
    changed = updates._changed_winners(spark, [version], backlog)
    assert "SortMergeJoin" in plans["known-ids"] and "Broadcast" not in plans["known-ids"]
    assert not {*backlog.inputFiles()} & {*changed.inputFiles()}
    assert "LeftSemi, BuildRight" in changed._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.before and r.before.block, r.after.block) for r in changed.collect()} == {(None, "b", "c"), ("4", None, "b")}


@pytest.mark.parametrize("fails", ["_log", "write_documents"])
def test_interrupted_update_is_made_up_for(spark, scratch, monkeypatch, fails):
    folder, root, docs = data_dir("sf0.001"), f"{scratch}/state", f"{scratch}/reports"
    module, calls = (versioned if fails == "_log" else files), []
    works = getattr(module, fails)

    def breaks(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("interrupted")
        return works(*args, **kwargs)

    monkeypatch.setattr(module, fails, breaks)
    with pytest.raises(RuntimeError, match="interrupted"):
        updates.update_count_reports(spark, folder, root, docs)
    monkeypatch.setattr(module, fails, works)
    updates.update_count_reports(spark, folder, root, docs)
    assert updates.update_count_reports(spark, folder, root, docs).count() == 0

    refresh.refresh_reports(spark, folder, f"{scratch}/refresh")
    for name in list(report_set.COLLECTIONS.values())[:4]:
        found, expected = (files.read_documents(spark, r, name).collect() for r in (docs, f"{scratch}/refresh/reports"))
        assert found and found == expected


def test_single_report_replaces_the_collection_of_the_full_flow(spark, scratch):
    spark.conf.set("spark.blotter.reports.dir", scratch)
    try:
        refresh.refresh_reports(spark, data_dir("sf0.001"))
        for query, name in report_set.COLLECTIONS.items():
            old = versioned.current_path(spark, f"{scratch}/{name}")
            report = getattr(batch, query)(spark, data_dir("sf0.001"))
            assert versioned.current_path(spark, f"{scratch}/{name}") > old
            assert files.read_documents(spark, scratch, name, schema=report.schema).collect() == report.collect()
    finally:
        spark.conf.unset("spark.blotter.reports.dir")
