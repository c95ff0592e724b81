from datetime import date
from decimal import Decimal as D

from martwright.context import INITIAL_LOAD
from martwright.operators.promotions import promotion_candidates, resolve_promotions

LINE = "order_item_id bigint, order_id bigint, product_id bigint, order_channel string, order_date_only date"
PROMO = ("promotion_id bigint, promotion_code string, product_id bigint, start_date date, end_date date, "
         "discount_pct decimal(5,2), channel string")


def _resolve(spark, lines, promos):
    cands = promotion_candidates(spark.createDataFrame(lines, LINE), spark.createDataFrame(promos, PROMO))
    return {r.order_item_id: r for r in resolve_promotions(cands, INITIAL_LOAD).collect()}, cands


def test_boundaries_inclusive_and_next_day_excluded(spark):
    lines = [(1, 10, 5, "store", date(2024, 1, 31)), (2, 11, 5, "store", date(2024, 2, 1))]
    promos = [(100, "P", 5, date(2024, 1, 1), date(2024, 1, 31), D("10.00"), "all")]
    won, _ = _resolve(spark, lines, promos)
    assert set(won) == {1}


def test_all_beats_lower_channel_specific_and_ties(spark):
    lines = [(1, 10, 5, "online", date(2024, 1, 10)), (2, 10, 6, "online", date(2024, 1, 10)),
             (3, 10, 7, "online", date(2024, 1, 10))]
    promos = [
        (100, "A", 5, date(2024, 1, 1), date(2024, 1, 31), D("20.00"), "online"),
        (101, "B", 5, date(2024, 1, 1), date(2024, 1, 31), D("25.00"), "all"),
        # equal percent: later start wins
        (200, "C", 6, date(2024, 1, 1), date(2024, 1, 31), D("15.00"), "all"),
        (201, "D", 6, date(2024, 1, 5), date(2024, 1, 31), D("15.00"), "online"),
        # equal percent and start: higher id wins
        (300, "E", 7, date(2024, 1, 1), date(2024, 1, 31), D("15.00"), "all"),
        (301, "F", 7, date(2024, 1, 1), date(2024, 1, 31), D("15.00"), "all"),
    ]
    won, _ = _resolve(spark, lines, promos)
    assert won[1].promotion_id == 101 and won[2].promotion_id == 201 and won[3].promotion_id == 301


def test_null_bounds_never_match_and_null_channel_matches_only_all(spark):
    lines = [(1, 10, 5, None, date(2024, 1, 10)), (2, 11, 6, "store", date(2024, 1, 10))]
    promos = [(100, "A", 5, date(2024, 1, 1), date(2024, 1, 31), D("30.00"), "store"),
              (101, "B", 5, date(2024, 1, 1), date(2024, 1, 31), D("5.00"), "all"),
              (102, "C", 6, date(2024, 1, 1), None, D("50.00"), "all")]
    won, cands = _resolve(spark, lines, promos)
    assert won[1].promotion_id == 101 and 2 not in won
    assert cands.count() == 1


def test_null_percent_ranks_last_but_wins_alone(spark):
    lines = [(1, 10, 5, "app", date(2024, 1, 10)), (2, 11, 6, "app", date(2024, 1, 10))]
    promos = [(100, "A", 5, date(2024, 1, 1), date(2024, 1, 31), None, "all"),
              (101, "B", 5, date(2024, 1, 1), date(2024, 1, 31), D("1.00"), "all"),
              (200, "C", 6, date(2024, 1, 1), date(2024, 1, 31), None, "all")]
    won, _ = _resolve(spark, lines, promos)
    assert won[1].promotion_id == 101 and won[2].promotion_id == 200


def test_repeated_line_rows_give_one_winner(spark):
    lines = [(1, 10, 5, "app", date(2024, 1, 10))] * 3
    promos = [(100, "A", 5, date(2024, 1, 1), date(2024, 1, 31), D("10.00"), "all")] * 2
    won, cands = _resolve(spark, lines, promos)
    assert cands.count() == 6 and len(won) == 1


def test_salting_a_hot_product_leaves_the_result_unchanged(spark):
    from martwright.operators.skew import hot_keys
    lines = [(i, 10 + i % 3, 5 if i % 2 else 6, "app" if i % 3 else None, date(2024, 1, 1 + i % 28)) for i in range(300)]
    promos = [(100, "A", 5, date(2024, 1, 1), date(2024, 1, 20), D("10.00"), "all"),
              (101, "B", 5, date(2024, 1, 10), date(2024, 1, 31), D("20.00"), "app"),
              (102, "C", 6, date(2024, 1, 1), date(2024, 1, 31), D("5.00"), "all")]
    ldf, pdf = spark.createDataFrame(lines, LINE), spark.createDataFrame(promos, PROMO)
    assert sorted(hot_keys(ldf, "product_id", 0.3)) == [5, 6]
    plain = promotion_candidates(ldf, pdf)
    salted = promotion_candidates(ldf, pdf, hot_products=[5, 6])
    assert sorted(plain.collect()) == sorted(salted.collect())


def test_a_winner_without_percent_leaves_the_gross_amount(spark, odd_dir):
    from martwright.plans.load_jobs import promotion_resolution, sales_enriched
    winners = promotion_resolution(spark, odd_dir).where("discount_pct IS NULL").select("order_item_id")
    lines = sales_enriched(spark, odd_dir).join(winners, "order_item_id").where("gross_amount IS NOT NULL")
    got = lines.select("discount_amount", "gross_amount", "net_amount").collect()
    assert got and all(r.discount_amount == 0 and r.net_amount == r.gross_amount for r in got)
