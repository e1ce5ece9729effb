"""Numbered snapshots: one winner for each number, whoever writes at once or stops half way."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from rxclaims import schemas as S
from rxclaims.plans import crosswalk_job
from rxclaims.sinks import snapshots
from rxclaims.sinks.snapshots import SnapshotTable, create_once
from tests.helpers import raw_claims


def members(spark, *numbers):
    return raw_claims(spark, [(i, m, "2020-01-05", "00011000101", "A", "X", "1", "1", "", "0", "", "") for i, m in enumerate(numbers)])


def test_a_file_is_created_once(spark, tmp_dir):
    with ThreadPoolExecutor(16) as pool:
        won = list(pool.map(lambda i: create_once(spark, f"{tmp_dir}/c/1.json", f"writer {i}"), range(64)))
    assert sum(won) == 1
    assert open(f"{tmp_dir}/c/1.json").read() == f"writer {won.index(True)}"


def test_a_rename_replaces_nothing(spark, tmp_dir):
    target = f"file://{tmp_dir}/1.json"
    drafts = [f"file://{tmp_dir}/.{uuid.uuid4().hex}" for _ in range(2)]
    assert snapshots._rename_once(spark, drafts[0], target, "first")
    assert not snapshots._rename_once(spark, drafts[1], target, "second")
    assert open(f"{tmp_dir}/1.json").read() == "first"


def test_writers_at_once_lose_no_id(spark, tmp_dir):
    store = crosswalk_job.crosswalk_store(f"{tmp_dir}/store")
    deliveries = [("M1", "M2"), ("M2", "M3"), ("M3", "M4", "m1"), ("M1", "M5 ")]
    with ThreadPoolExecutor(4) as pool:
        numbers = list(pool.map(lambda d: crosswalk_job.extend_stored_crosswalk(spark, members(spark, *d), store), deliveries))
    final = {r.member_number: r.patient_id for r in store.read(spark, store.latest(spark)).collect()}
    assert sorted(final) == sorted({m for d in deliveries for m in d})
    assert len(set(final.values())) == len(final) == store.read(spark, store.latest(spark)).count()
    for number, delivery in zip(numbers, deliveries, strict=True):
        seen = {r.member_number: r.patient_id for r in store.read(spark, number).collect()}
        assert set(delivery) <= set(seen) and seen.items() <= final.items()


def test_a_stopped_writer_blocks_nobody(spark, tmp_dir, monkeypatch):
    store = crosswalk_job.crosswalk_store(f"{tmp_dir}/store")
    with monkeypatch.context() as broken:
        broken.setattr(snapshots, "create_once", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            crosswalk_job.extend_stored_crosswalk(spark, members(spark, "M1"), store)
    assert store.latest(spark) == 0
    assert crosswalk_job.extend_stored_crosswalk(spark, members(spark, "M1"), store) == 1
    assert store.read(spark, 1).count() == 1


def test_many_commits_are_written_together(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(snapshots, "MOST_FOLDERS", 2)
    table = SnapshotTable(tmp_dir, spark.createDataFrame([], "n long").schema)
    for n in range(5):
        assert table.add(spark.createDataFrame([(n,)], "n long"), on=n)
        assert not table.add(spark.createDataFrame([(99,)], "n long"), on=n)
    for n in range(6):
        assert sorted(r.n for r in table.read(spark, n).collect()) == list(range(n))
    assert len(table._folders(spark, 5)) < 4


def test_a_rerun_keeps_every_id(spark, tmp_dir):
    store = crosswalk_job.crosswalk_store(f"{tmp_dir}/store")
    stored = [("M1", "11111111-1111-4111-8111-111111111111", None), ("GONE", "22222222-2222-4222-8222-222222222222", None)]
    store.add(spark.createDataFrame(stored, S.CROSSWALK_SCHEMA), on=0)
    rows = {r.member_number: r for r in crosswalk_job.compare_reruns(spark, members(spark, "M1", "M2", "M2 "), store).collect()}
    assert {m: (r.is_new, r.first_dispenses, r.second_dispenses, r.kept) for m, r in rows.items()} == {
        "M1": (False, 1, 1, True), "GONE": (False, 0, 0, True), "M2": (True, 1, 1, True), "M2 ": (True, 1, 1, True),
    }
    assert store.latest(spark) == 2 and rows["M1"].second_id == stored[0][1]
