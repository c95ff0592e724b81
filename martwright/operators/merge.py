"""Row-level maintenance expressed as "next state" DataFrames.

Parquet tables cannot be updated in place, so each operator returns the table's complete
next state; callers write it to a new location. Merges are joins with presence markers, so
an update to NULL takes effect and NULL keys never match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.context import RunContext
from martwright.operators.keys import dense_keys, next_key


class DuplicateSourceKey(ValueError):
    """A change batch holds two different rows for one key."""


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def reject_duplicate_keys(rows: DataFrame, keys) -> None:
    """Raise if two different rows share a non-NULL key (rows must already be distinct)."""
    ks = _keys(keys)
    clash = (rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in ks]))
             .groupBy(*ks).count().where(F.col("count") > 1).limit(1).collect())
    if clash:
        raise DuplicateSourceKey(f"change batch has different rows for key {clash[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys, stamps: dict[str, Column] | None = None,
           marker: str | None = None, conflicts: str = "fail") -> DataFrame:
    """Merge a change batch into a table by key.

    Over the columns both sides share: every target row whose key is in the batch takes the
    batch row (several target rows of one key are each replaced), batch rows with new keys
    are inserted, and target rows with keys absent from the batch stay unchanged, so
    deletions do not propagate. Exact repeated batch rows count once. ``stamps`` are set on
    updated and inserted rows. ``marker`` names an optional column holding 'kept',
    'updated' or 'inserted'.

    Two different batch rows for one key raise with ``conflicts='fail'``. With
    ``conflicts='replace'`` (for sources whose keys are not promised unique) the target
    rows of such a key are dropped and every distinct batch row of the key is inserted.
    """
    ks = _keys(keys)
    shared = [c for c in target.columns if c in source.columns]
    src = source.select(*shared).distinct()
    stamps = {c: v for c, v in (stamps or {}).items() if c in target.columns}
    if conflicts == "fail":
        reject_duplicate_keys(src, ks)
        return _merge_unique(target, src, ks, shared, stamps, marker)
    clashing = (src.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in ks]))
                .groupBy(*ks).count().where(F.col("count") > 1).select(*ks))
    unique_src = src.join(clashing, ks, "left_anti")
    merged = _merge_unique(target.join(clashing, ks, "left_anti").select(*target.columns), unique_src, ks, shared,
                           stamps, marker)
    replaced = _as_target_rows(src.join(clashing, ks, "left_semi"), target, shared, stamps, marker, "updated")
    return merged.unionByName(replaced)


def _as_target_rows(rows: DataFrame, target: DataFrame, shared: list[str], stamps: dict, marker: str | None,
                    label: str) -> DataFrame:
    extra = dict(stamps)
    for c in target.columns:
        if c not in shared and c not in extra:
            extra[c] = F.lit(None).cast(target.schema[c].dataType)
    if marker:
        extra[marker] = F.lit(label)
    return rows.withColumns(extra).select(*target.columns, *([marker] if marker else []))


def _merge_unique(target: DataFrame, src: DataFrame, ks: list[str], shared: list[str], stamps: dict,
                  marker: str | None) -> DataFrame:
    payload = [c for c in shared if c not in ks]
    renamed = src.select(*ks, *[F.col(c).alias(f"_new_{c}") for c in payload], F.lit(True).alias("_hit"))
    joined = target.join(renamed, ks, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in payload}
    cols.update({c: F.when(hit, v).otherwise(F.col(c)) for c, v in stamps.items()})
    if marker:
        cols[marker] = F.when(hit, F.lit("updated")).otherwise(F.lit("kept"))
    matched = joined.withColumns(cols).select(*target.columns, *([marker] if marker else []))
    # An anti join never multiplies rows, so the target keys need no distinct (no extra aggregation).
    inserted = src.join(target.select(*ks), ks, "left_anti")
    return matched.unionByName(_as_target_rows(inserted, target, shared, stamps, marker, "inserted"))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Insert-only merge: append the distinct rows whose key occurs nowhere in the target."""
    ks = _keys(keys)
    fresh = rows.select(*target.columns).distinct().join(target.select(*ks), ks, "left_anti")
    return target.unionByName(fresh)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Bulk correction: rows where ``condition`` is true take the assignments.

    Every right-hand side reads the OLD row, as one statement would.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def replace_by_key(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Idempotent reload: drop every target row of the keys present in ``rows``, add ``rows``.

    Exact repeats in ``rows`` collapse to one.
    """
    ks = _keys(keys)
    fresh = rows.select(*target.columns).distinct()
    kept = target.join(fresh.select(*ks), ks, "left_anti").select(*target.columns)
    return kept.unionByName(fresh)


def add_columns_backfill(df: DataFrame, defaults: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add missing columns and fill NULLs with a default, keeping existing values."""
    cols = {}
    for name, (dtype, default) in defaults.items():
        current = F.col(name) if name in df.columns else F.lit(None).cast(dtype)
        cols[name] = F.coalesce(current.cast(dtype), default.cast(dtype))
    return df.withColumns(cols)


# ---- slowly changing dimensions -----------------------------------------------------

def detect_changes(snapshot: DataFrame, dim: DataFrame, bid: str, hash_col: str = "record_hash") -> DataFrame:
    """Distinct (id, hash) rows of a cleaned snapshot that no current version matches.

    A NULL hash compares as the empty string. change_type is 'new' when the id has no
    current version at all, else 'changed'. Deleted ids are not reported. The attribute
    columns of the snapshot row are carried along.
    """
    snap = snapshot.where(F.col(bid).isNotNull()).dropDuplicates([bid, hash_col])
    cur = dim.where(F.col("is_current")).select(F.col(bid).alias("_cid"),
                                                F.coalesce(F.col(hash_col), F.lit("")).alias("_chash"))
    unmatched = snap.join(cur, (F.col(bid) == F.col("_cid"))
                          & (F.coalesce(F.col(hash_col), F.lit("")) == F.col("_chash")), "left_anti")
    current_ids = cur.select(F.col("_cid").alias(bid)).distinct().withColumn("_known", F.lit(True))
    return (unmatched.join(current_ids, bid, "left")
            .withColumn("change_type", F.when(F.col("_known"), F.lit("changed")).otherwise(F.lit("new")))
            .drop("_known"))


def scd2(dim: DataFrame, snapshot: DataFrame, key: str, bid: str, attrs: list[str], ctx: RunContext,
         hash_col: str = "record_hash") -> DataFrame:
    """Type-2 history from a cleaned snapshot, with one change set and one clock reading.

    Changed ids have their current versions closed at ``now``; every change row opens a new
    current version with a key above the previous maximum, dense in id order. New ids get a
    first version. Unchanged rows, old history and the unknown member stay as they were.
    """
    now = ctx.now_lit()
    changes = detect_changes(snapshot, dim, bid, hash_col)
    closing = changes.where(F.col("change_type") == "changed").select(F.col(bid).alias("_close_id")) \
                     .distinct().withColumn("_close", F.lit(True))
    flagged = dim.join(closing, F.col(bid) == F.col("_close_id"), "left")
    close = F.coalesce(F.col("_close"), F.lit(False)) & F.col("is_current")
    kept = flagged.withColumns({
        "effective_to": F.when(close, now).otherwise(F.col("effective_to")),
        "is_current": F.when(close, F.lit(False)).otherwise(F.col("is_current")),
        "updated_at": F.when(close, now).otherwise(F.col("updated_at")),
    }).select(*dim.columns)
    opened = changes.select(bid, *attrs, hash_col).withColumns({
        "effective_from": now, "effective_to": F.lit(None).cast("timestamp"), "is_current": F.lit(True),
        "created_at": now, "updated_at": now})
    opened = dense_keys(opened, [bid, hash_col], key, start=next_key(dim, key))
    return kept.unionByName(opened.select(*dim.columns))


def _standin(column: str, role: str, dtype: str) -> Column:
    """Comparison value of an attribute with NULL replaced by its stand-in.

    ``role`` names the attribute: a start date stands in as 1900-01-01, an end date as
    9999-12-31, a channel as '' and is compared in lower case; other text as '', decimals as
    0 and other numbers as -1.
    """
    col = F.col(column)
    if role == "start_date":
        return F.coalesce(col, F.lit("1900-01-01").cast("date"))
    if role == "end_date":
        return F.coalesce(col, F.lit("9999-12-31").cast("date"))
    if role == "channel":
        return F.coalesce(F.lower(col), F.lit(""))
    if dtype == "string":
        return F.coalesce(col, F.lit(""))
    if dtype.startswith("decimal"):
        return F.coalesce(col, F.lit(0).cast(dtype))
    return F.coalesce(col, F.lit(-1).cast(dtype))


def scd1(dim: DataFrame, snapshot: DataFrame, key: str, bid: str, attrs: list[str], ctx: RunContext) -> DataFrame:
    """Type-1 upsert: known ids are updated in place, keeping key and created_at.

    An id changes when any attribute differs, with NULL equal to a stand-in (empty string,
    -1, 0, 1900-01-01 for a start, 9999-12-31 for an end) and channel case ignored. New ids
    get keys above the previous maximum, dense in id order; ids missing from the snapshot
    stay. An id may have several rows on both sides: rows that are equal stay as they are, the
    others are paired in order, and rows left over are inserted, or take the id's greatest row.
    """
    now = ctx.now_lit()
    types = dict((f.name, f.dataType.simpleString()) for f in dim.schema.fields)
    same = F.struct(*[_standin(a, a, types[a]).alias(a) for a in attrs])
    snap = (snapshot.where(F.col(bid).isNotNull()).select(bid, *attrs).withColumn("_same", same)
            .dropDuplicates([bid, "_same"]))
    marked = dim.withColumn("_same", same)
    greatest = snap.groupBy(bid).agg(F.max(F.struct(*attrs)).alias("_greatest"))
    kept = snap.select(bid, "_same", F.lit(True).alias("_kept"))
    known = marked.join(kept, [bid, "_same"], "left").join(greatest, bid, "left")
    stale = F.col("_greatest").isNotNull() & F.col("_kept").isNull()
    # Rows to replace and rows to place are numbered within their id.
    known = known.withColumn("_r", F.when(stale, F.row_number().over(Window.partitionBy(bid, stale).orderBy(key))))
    waiting = snap.join(marked.select(bid, "_same"), [bid, "_same"], "left_anti")
    order = Window.partitionBy(bid).orderBy(*[F.col(a).desc_nulls_last() for a in attrs])
    waiting = waiting.withColumn("_r", F.row_number().over(order)).select(bid, "_r", F.struct(*attrs).alias("_new"))
    new = F.coalesce("_new", "_greatest")
    updated = known.join(waiting, [bid, "_r"], "left").withColumns({
        **{a: F.when(stale, new[a]).otherwise(F.col(a)) for a in attrs},
        "updated_at": F.when(stale, now).otherwise(F.col("updated_at")),
    }).select(*dim.columns)
    fresh = (waiting.join(known.where(stale).select(bid, "_r"), [bid, "_r"], "left_anti").select(bid, "_new.*")
             .withColumns({"created_at": now, "updated_at": now}))
    fresh = dense_keys(fresh, [bid], key, start=next_key(dim, key))
    return updated.unionByName(fresh.select(*dim.columns))
