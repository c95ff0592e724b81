"""Evaluate measures at any grain of dimension attributes along the star's relationships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import MEASURES, NEEDS
from martwright.operators.facts import RELATIONSHIPS
from martwright.operators.skew import hot_keys, salted_join

# Dimensions bounded by the number of distinct days or names; broadcast when joined.
BOUNDED_DIMENSIONS = {"dim_date", "dim_channel", "dim_payment_method", "dim_order_status"}
_FACT_KEY_OF = {dim: (fkey, dkey) for _, fkey, dim, dkey in RELATIONSHIPS}


def _qualify(attribute: str, star: dict[str, DataFrame]) -> tuple[str, str]:
    """'dim.column' or a column name unique among the dimensions -> (dimension, column)."""
    if "." in attribute:
        dim, col = attribute.split(".", 1)
        return dim, col
    owners = [d for d in _FACT_KEY_OF if attribute in star[d].columns and attribute != _FACT_KEY_OF[d][1]]
    if len(owners) != 1:
        raise ValueError(f"attribute {attribute!r} must be qualified as dimension.column; found in {owners}")
    return owners[0], attribute


def star_frame(star: dict[str, DataFrame], attributes: list[str]) -> DataFrame:
    """The fact left-joined to the dimensions that provide ``attributes``, by surrogate key.

    All versions of a dimension stay in, so facts on historical versions keep their
    attributes. Each attribute appears under its plain column name.
    """
    fact = star["fact_sales"]
    by_dim: dict[str, list[str]] = {}
    for attr in attributes:
        dim, col = _qualify(attr, star)
        by_dim.setdefault(dim, [])
        if col not in by_dim[dim]:
            by_dim[dim].append(col)
    out = fact
    for dim, cols in by_dim.items():
        fkey, dkey = _FACT_KEY_OF[dim]
        side = star[dim].select(F.col(dkey).alias(f"_{dim}_key"), *[F.col(c).alias(f"_{dim}_{c}") for c in cols])
        if dim in BOUNDED_DIMENSIONS:
            out = out.join(F.broadcast(side), F.col(fkey) == F.col(f"_{dim}_key"), "left")
        else:
            # Unpromoted lines and storeless orders share the unknown member (-1); best-sellers and guests are hot, too.
            out = salted_join(out, side, fkey, f"_{dim}_key", "left", sorted({-1, *hot_keys(fact, fkey)}), ["sales_key"])
        out = out.drop(f"_{dim}_key")
        for c in cols:
            out = out.withColumnRenamed(f"_{dim}_{c}", attribute_column(fact, dim, c))
    return out


def attribute_column(fact: DataFrame, dim: str, column: str) -> str:
    """Name of a dimension attribute in the joined frame: its own name unless the fact has it."""
    return column if column not in fact.columns else f"{dim}_{column}"


def star_query(star: dict[str, DataFrame], measures: list[str], by: list[str] = (),
               where: Column | None = None, where_attributes: list[str] = ()) -> DataFrame:
    """Group the fact by dimension attributes ``by`` and evaluate the named measures.

    ``where`` filters rows before grouping and may use fact columns and the dimension
    attributes listed in ``by`` or ``where_attributes``.
    """
    needed = list(dict.fromkeys([*by, *where_attributes, *[n for m in measures for n in NEEDS.get(m, [])]]))
    frame = star_frame(star, needed)
    if where is not None:
        frame = frame.where(where)
    group = [attribute_column(star["fact_sales"], *_qualify(a, star)) for a in by]
    aggs = [MEASURES[m]().alias(m) for m in measures]
    return frame.groupBy(*group).agg(*aggs) if group else frame.agg(*aggs)
