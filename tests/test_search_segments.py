import datetime as dt

import numpy as np

from lookalike.operators import segments

D = dt.date


SEG = "hh_id_in_wh long, business_date date, is_member boolean, member_segment string"


def seg_rows():
    months = [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]
    pattern = {1: [True, False, True], 2: [False, False, True], 3: [True, True, True], 4: [False, False, False]}
    return [(h, m, f, "affluent" if f else None) for h, flags in pattern.items() for m, f in zip(months, flags)]


def test_segment_switches(spark):
    df = spark.createDataFrame(seg_rows(), SEG)
    got = {r.hh_id_in_wh: r.first_switch_date for r in segments.segment_switches(df).collect()}
    assert got == {1: D(2023, 3, 1), 2: D(2023, 3, 1)}
    assert segments.segment_switches(df, "2023-03-01", 6).count() == 0


def test_split_population_and_conversions(spark):
    seg = spark.createDataFrame(seg_rows(), SEG)
    snaps = spark.createDataFrame([(h, D(2022, 1, 1)) for h in (1, 2, 3, 4, 5)], "hh_id_in_wh long, business_date date")
    pop = {r.hh_id_in_wh: r.population for r in segments.split_population(snaps, seg, "2023-02-15").collect()}
    assert pop == {1: "affluent", 2: "candidate", 3: "affluent", 4: "candidate", 5: "candidate"}
    conv = {r.hh_id_in_wh for r in segments.valid_conversions(snaps, seg, "2023-02-15", 6).collect()}
    assert conv == {2}
    elig = {r.hh_id_in_wh for r in segments.eligible_candidates(snaps, seg, "2023-02-15").collect()}
    assert elig == {2, 4, 5}
