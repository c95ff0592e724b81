from collections import Counter

from martwright.operators.profile import profile


def profile_by_hand(df):
    for c in df.columns:
        rows = df.selectExpr(f"`{c}`", f"string(`{c}`)").collect()
        values = Counter((v.encode() if isinstance(v, str) else v, text) for v, text in rows if v is not None)
        ordered = sorted(values)
        top = min(values, key=lambda v: (-values[v], v)) if values else (None, None)
        yield (c, len(rows), len(rows) - values.total(), len(values), *((ordered[0][1], ordered[-1][1]) if values else (None, None)), top[1], values[top])


def test_profile_orders_numbers_by_value_and_keeps_empty_tables(spark):
    rows = spark.createDataFrame([(10, "b", None), (9, "", None), (10, "b", None), (9, None, None)], "n int, t string, empty double")
    found = sorted(map(tuple, profile(spark, {"some": rows, "none": rows.limit(0)}).collect()))
    assert found == [("none", c, 0, 0, 0, None, None, None, 0) for c in ("empty", "n", "t")] + [
        ("some", "empty", 4, 4, 0, None, None, None, 0), ("some", "n", 4, 0, 2, "9", "10", "9", 2), ("some", "t", 4, 1, 2, "", "b", "b", 2)]
