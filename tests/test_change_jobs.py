"""Changes, restated sales and promotion effects, compared with plain Python."""

from datetime import date, datetime, timezone

import pytest

from martwright.functions.hashing import record_hash
from martwright.operators.changes import changed_values
from martwright.operators.promotion_effect import promotion_lift as lift


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def as_text(value):
    if isinstance(value, datetime):
        text = value.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        return text.rstrip("0").rstrip(".")
    return value if value is None or isinstance(value, str) else str(value).lower()


def test_a_value_that_moves_to_a_null_column_changes_twice(spark):
    schema = "id long, a string, b string, source_updated_at string"
    rows = [spark.createDataFrame([(1, *v, at)], schema) for v, at in ((("x", None), "t1"), ((None, "x"), "t2"))]
    assert {tuple(r) for r in changed_values(*rows, "id").collect()} == {(1, "a", "x", None), (1, "b", None, "x")}


# Made up for the test: one product, a promotion of two days and the two days before it.
def test_lift_compares_equally_long_periods(spark):
    promotions = spark.createDataFrame([(1, 7, " All", date(2024, 3, 3), date(2024, 3, 4)), (1, 7, "APP", date(2024, 3, 3), date(2024, 3, 4)),
                                        (2, 7, "all", date(2024, 3, 4), date(2024, 3, 3)), (3, 8, "all", date(2024, 1, 1), date(2024, 1, 1)),
                                        (4, None, "all", date(2024, 1, 1), date(2024, 1, 1))],
                                       "promotion_id long, product_id long, channel string, start_date date, end_date date")
    days = [(1, 1, "app"), (2, 2, None), (3, 3, "app"), (4, 4, "all"), (5, 5, "app"), (6, None, "app")]
    orders = spark.createDataFrame([(i, datetime(2024, 3, d, 12, tzinfo=timezone.utc) if d else None, c) for i, d, c in [*days, days[0]]],
                                   "order_id long, order_date timestamp, channel string")
    lines = spark.createDataFrame([(i, i, 7, 10 ** i) for i in range(1, 8)] + [(1, 1, 7, 10), (9, 3, 7, None)],
                                  "order_item_id long, order_id long, product_id long, quantity int")
    got = {(r.promotion_id, r.channel): (r.units_during, r.units_before, r.lift) for r in lift(promotions, lines, orders).collect()}
    assert got == {(1, "all"): (11000, 110, 99.0), (1, "app"): (1000, 10, 99.0), (3, "all"): (0, 0, None)}
