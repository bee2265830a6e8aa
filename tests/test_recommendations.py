import datetime as dt
import math

from lookalike.operators import recommendations

D = dt.date
SNAPS = "ip_id long, business_date date, prd_name string, curr_bal_amt double"
OPENINGS = "ip_id long, segmt_prod_type string, business_date date, open_date date, flag long"


def test_unheld_products_use_only_what_was_known(spark):
    snaps = spark.createDataFrame(
        [(1, D(2023, 1, 1), "A", 10.0), (1, D(2023, 9, 1), "B", 5.0), (2, D(2023, 2, 1), "B", None), (3, D(2023, 9, 1), "A", 1.0)], SNAPS
    )
    openings = spark.createDataFrame(
        [(1, "A", D(2023, 1, 1), D(2023, 1, 1), 1), (2, "B", D(2023, 1, 1), D(2023, 1, 1), 0), (2, "C", D(2023, 9, 1), D(2023, 1, 1), 1)], OPENINGS
    )
    got = {(r.ip_id, r.prd_name): r for r in recommendations.unheld_products(snaps, openings, "2023-06-30").collect()}
    assert set(got) == {(1, "B"), (2, "A")}
    assert got[1, "B"].product_share < got[2, "A"].product_share and got[2, "A"].mean_balance == 0.0


def test_opened_pairs_lie_within_the_period(spark):
    days = [D(2023, 6, 30), D(2023, 7, 1), D(2023, 12, 29), D(2023, 12, 30)]
    openings = spark.createDataFrame([(i, "A", d, d, 1) for i, d in enumerate(days)] + [(9, "A", days[1], days[1], 0)], OPENINGS)
    assert {r.ip_id for r in recommendations.opened_pairs(openings, "2023-06-30").collect()} == {1, 2}


def test_ranks_and_hits(spark):
    scored = spark.createDataFrame([(1, "B", 0.5), (1, "A", 0.5), (1, "C", 0.9), (2, "A", 0.1)], "ip_id long, prd_name string, probability double")
    ranked = recommendations.rank_products(scored)
    assert {(r.ip_id, r.prd_name): r.product_rank for r in ranked.collect()} == {(1, "C"): 1, (1, "A"): 2, (1, "B"): 3, (2, "A"): 1}
    opened = spark.createDataFrame([(2, "A"), (1, "B"), (7, "A")], "ip_id long, prd_name string")
    rows = sorted(map(tuple, recommendations.hits_by_rank(ranked, opened).collect()))
    assert rows == [(1, 2, 1, 0.5, 0.5), (2, 1, 0, 0.0, 0.5), (3, 1, 1, 1.0, 1.0)]
    assert {r.capture_rate for r in recommendations.hits_by_rank(ranked, opened.limit(0)).collect()} == {0.0}
