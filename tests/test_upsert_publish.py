import datetime as dt

from pyspark.sql import functions as F

from lookalike.sources import ingest, sinks, upsert
from tests.test_ingest import SNAP_SCHEMA, snap


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_in_any_order_and_twice(spark, tmp_run):
    # Made-up rows for the test, one with a deliberately unreadable date.
    rows = [snap(1, "2023-01-02", 1, bal=1.0), snap(1, "2023-01-02", 5, bal=2.0), snap(2, "2023-01-03", 2),
            snap(3, "2023-01-03", 7, bal=9.0), snap(3, "bad", 8), snap(1, "2023-01-02", 3, bal=3.0)]
    raw = spark.createDataFrame(rows, SNAP_SCHEMA)
    want = ingest.ingest_account_snapshots(raw)[0]
    batches = [raw.where(F.col("ar_id") == i) for i in (3, 1, 2)]
    store = f"{tmp_run}/store"
    for b in batches + batches[:1]:
        upsert.merge_into_store(spark, store, b)
    assert same(upsert.read_store(spark, store), want)


def test_publish_replaces_only_its_cutoff(spark, tmp_run):
    store = f"{tmp_run}/features"
    a = spark.createDataFrame([(1, 1.0)], "hh_id_in_wh long, x double")
    b = spark.createDataFrame([(2, 2.0)], "hh_id_in_wh long, x double")
    sinks.publish_snapshot(a, store, "2023-11-30")
    sinks.publish_snapshot(a, store, "2023-12-31")
    sinks.publish_snapshot(b, store, "2023-12-31")
    assert [r.hh_id_in_wh for r in sinks.read_snapshot(spark, store, "2023-12-31").collect()] == [2]
    assert [r.hh_id_in_wh for r in sinks.read_snapshot(spark, store, dt.date(2023, 11, 30)).collect()] == [1]


def test_store_starts_from_an_empty_batch(spark, sf0001, tmp_run):
    from lookalike.plans import jobs

    late = jobs.upsert_account_snapshots(spark, sf0001, load_cutoff="1999-01-01 00:00:00", store=f"{tmp_run}/late")
    usual = jobs.upsert_account_snapshots(spark, sf0001, store=f"{tmp_run}/usual")
    assert late.count() == usual.count() > 0 and late.exceptAll(usual).isEmpty()


def test_readers_see_nothing_of_a_run_that_stops_before_the_switch(spark, tmp_run, monkeypatch):
    store = f"{tmp_run}/store"
    first = spark.createDataFrame([snap(1, "2023-01-02", 1, bal=1.0), snap(2, "2023-01-03", 1, bal=5.0)], SNAP_SCHEMA)
    later = spark.createDataFrame([snap(1, "2023-01-02", 9, bal=2.0)], SNAP_SCHEMA)
    upsert.merge_into_store(spark, store, first)
    before = upsert.read_store(spark, store).collect()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(sinks, "_switch", stop)
        try:
            upsert.merge_into_store(spark, store, later)
        except RuntimeError:
            pass
    assert sorted(upsert.read_store(spark, store).collect()) == sorted(before)
    upsert.merge_into_store(spark, store, later)
    assert {r.ar_id: r.curr_bal_amt for r in upsert.read_store(spark, store).collect()} == {1: 2.0, 2: 5.0}


def test_a_batch_of_invalid_rows_only_changes_nothing(spark, tmp_run):
    # Made-up rows with deliberately unreadable dates.
    store = f"{tmp_run}/store"
    bad = spark.createDataFrame([snap(1, "bad", 1), snap(2, "2023-02-30", 1)], SNAP_SCHEMA)
    days, quarantine = upsert.merge_into_store(spark, store, bad)
    assert days == [] and quarantine.count() == 2
    good = spark.createDataFrame([snap(1, "2023-01-02", 1)], SNAP_SCHEMA)
    assert upsert.merge_into_store(spark, store, good)[0] == ["2023-01-02"]
    assert upsert.read_store(spark, store).count() == 1
