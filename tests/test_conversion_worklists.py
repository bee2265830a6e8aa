"""Conversion chances, comparison of ranking methods and officers' worklists."""

import datetime as dt

import numpy as np

from lookalike.operators import conversion, segments
from lookalike.operators.household import HH
from lookalike.plans import conversion as jobs
from lookalike.plans import inputs


def test_places_put_missing_scores_last(spark):
    df = spark.createDataFrame([(1, 0.5), (2, None), (3, 0.9), (4, 0.5), (5, -0.1)], f"{HH} long, score double")
    got = {r[HH]: r.place for r in conversion.with_place(df, "score", "place").collect()}
    assert got == {3: 1, 1: 2, 4: 3, 5: 4, 2: 5}


def test_captured_by_size(spark):
    ranked = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 3), ("b", 2, 2), ("b", 3, 1)], f"method string, {HH} long, place int")
    joined = spark.createDataFrame([(3,), (3,), (9,)], f"{HH} long")
    got = {(r.method, r.list_size): tuple(r)[2:] for r in conversion.captured_by_size(ranked, joined, [1, 5]).collect()}
    assert got == {("a", 1): (1, 1, 0, 0.0, 0.0), ("a", 5): (3, 1, 1, 1 / 3, 1.0), ("b", 1): (1, 1, 1, 1.0, 1.0), ("b", 5): (3, 1, 1, 1 / 3, 1.0)}


def test_model_inputs_and_scaling(spark):
    df = spark.createDataFrame([(1, float(np.e) - 1), (2, None), (3, float("nan")), (4, 1 - float(np.e))], "id long, x double")
    assert [round(r.x, 9) for r in conversion.model_inputs(df, ["x"], ["id"]).orderBy("id").collect()] == [1.0, 0.0, 0.0, -1.0]


def test_chances_rank_later_converters_high(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    chances = jobs.predict_conversions(spark, root).toPandas()
    snaps, months = inputs.clean_snapshots(spark, root), inputs.clean_segments(spark, root)
    assert set(chances[HH]) == {r[HH] for r in segments.eligible_candidates(snaps, months).collect()}
    assert sorted(chances["conversion_rank"]) == list(range(1, len(chances) + 1)) and chances["probability"].between(0, 1).all()
    joined = chances[HH].isin([r[HH] for r in segments.converting_candidates(snaps, months).collect()])
    rank, n = chances["probability"].rank(), joined.sum()
    auc = (rank[joined].sum() - n * (n + 1) / 2) / (n * (len(chances) - n))
    assert n and auc >= 0.8


def test_without_past_conversions_all_chances_are_zero(spark, sf0001):
    # By this month end no candidate of an earlier one has six whole months behind it.
    chances = jobs.predict_conversions(spark, sf0001, "2022-02-28").toPandas()
    assert len(chances) and (chances["probability"] == 0).all()
    assert list(chances.sort_values("conversion_rank")[HH]) == sorted(chances[HH])


def test_both_ranking_methods_share_one_pass_over_the_snapshots(spark, sf0001, monkeypatch):
    calls, clean = [], inputs.clean_snapshots
    monkeypatch.setattr(inputs, "clean_snapshots", lambda *a: calls.append(a) or clean(*a))
    assert jobs.compare_prospect_methods(spark, sf0001, sizes=(10,)).count() == 2
    assert len(calls) == 1
