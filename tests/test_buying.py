from datetime import date, datetime
from decimal import Decimal

from martwright.operators.buying import bought_together, retention, with_scores, year_over_year


def test_retention_counts_customers_once_a_month(spark):
    days = [(1, "2023-11-30"), (1, "2023-11-02"), (1, "2024-01-05"), (2, "2023-11-09"), (3, "2024-01-31"), (3, None), (4, None)]
    orders = spark.createDataFrame([(c, d and datetime.fromisoformat(d + "T12:00:00")) for c, d in days], "customer_id long, order_date timestamp")
    assert sorted(map(tuple, retention(orders).collect())) == [("2023-11", 0, 2, 1.0), ("2023-11", 2, 1, 0.5), ("2024-01", 0, 1, 1.0)]
    assert retention(orders.limit(0)).count() == 0


def test_products_meet_once_an_order(spark):
    lines = [(1, 10), (1, 10), (1, 20), (2, 20), (2, 10), (2, 30), (3, 30), (9, 10), (9, 30)]
    lines = spark.createDataFrame(lines, "order_id long, product_id long")
    orders = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "order_id long")
    assert sorted(map(tuple, bought_together(lines, orders).collect())) == [
        (10, 20, 2, 2 * 3 / (2 * 2)), (10, 30, 1, 3 / (2 * 2)), (20, 30, 1, 3 / (2 * 2))]
    assert bought_together(lines.limit(0), orders).count() == 0


def test_scores_follow_the_share_of_lower_values(spark):
    values = [None, None, 3, 3, 3, 3, 5, 8, 8, 9, 1]
    rows = spark.createDataFrame([(v, date(2024, 1, 1)) for v in values], "value int, day date")
    got = with_scores(rows, {"value": "score", "day": "same"}).collect()
    rank = [-1 if v is None else v for v in values]
    assert sorted((r.value or 0, r.score, r.same) for r in got) == sorted(
        (v or 0, 1 + 5 * sum(x < (-1 if v is None else v) for x in rank) // len(rank), 1) for v in values)
    assert with_scores(rows.limit(0), {"value": "score"}).count() == 0
    assert [r.score for r in with_scores(rows.limit(1), {"value": "score"}).collect()] == [1]


def test_months_without_sales_are_filled(spark):
    sales = spark.createDataFrame([(2022, 12, "A", Decimal(5)), (2023, 2, "A", Decimal(4)), (2023, 12, "A", Decimal(10)), (2023, 3, None, None)],
                                  "year_number int, month_number int, category string, net_sales decimal(24,2)")
    found = {(r.category, r.year_number, r.month_number): r[3:] for r in year_over_year(sales, 2022 * 12 + 11, 2023 * 12 + 11).collect()}
    assert len(found) == 2 * 13
    assert found["A", 2022, 12] == (5, 5, None, None, None)
    assert found["A", 2023, 1] == (0, 0, None, None, None)
    assert found["A", 2023, 12] == (10, 14, 5, 5, 1.0)
    assert found[None, 2023, 12] == (0, 0, 0, 0, None)
