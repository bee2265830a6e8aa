import datetime as dt
from lookalike.plans import prospecting
from lookalike.sources import ingest, sinks


def test_published_lists_are_ranked_and_stored(spark, sf0001, tmp_run):
    rows = prospecting.publish_prospect_lists(spark, sf0001, store=tmp_run).collect()
    assert rows and {r.as_of for r in rows} == {dt.date(2023, 12, 31)}
    for segment in {r.segment for r in rows}:
        listed = sorted((r for r in rows if r.segment == segment), key=lambda r: r.prospect_rank)
        assert [r.prospect_rank for r in listed] == list(range(1, len(listed) + 1))
        assert listed == sorted(listed, key=lambda r: (-r.similarity, r.hh_id_in_wh))
    centres = sinks.read_snapshot(spark, f"{tmp_run}/clusters", "2023-12-31")
    used = {(r.segment, r.cluster_id) for r in rows}
    assert used <= {(r.segment, r.cluster_id) for r in centres.collect()}


def test_one_whole_segment_row_survives_a_month(spark):
    rows = [
        (1, "NON_Z", "2023-01-01", None), (1, " prem", "2023-01-15", "Affluent "), (1, "PREM", " 2023-01-01 ", None),
        (2, "NON_A", "2023-01-01", " "), (3, " ", "2023-01-01", None), (4, "PREM", "2023-02-30", None),
    ]
    raw = spark.createDataFrame(rows, "hh_id_in_wh long, seg_code string, business_date string, segment string")
    clean, quarantine = ingest.ingest_segment_history(raw)
    month = dt.date(2023, 1, 1)
    assert sorted(map(tuple, clean.collect())) == [(1, month, "PREM", True, "affluent"), (2, month, "NON_A", False, None)]
    assert {r.hh_id_in_wh: r.reason for r in quarantine.collect()} == {3: "missing seg_code", 4: "unreadable business_date"}
