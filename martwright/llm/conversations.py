"""Conversations as streams of rows: each one's turns in order, without holding whole conversations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

TURN = ("turn", "role", "text")


def in_order(rows: DataFrame, *before: str) -> DataFrame:
    """Each conversation's rows in one partition, by turn (nulls first), then role and text.

    Columns named in ``before`` order a conversation's rows before their turns do. Rows are sorted on
    disk where memory is short, so a conversation may be longer than memory.
    """
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *before, *TURN)


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(conv_id, its rows as tuples) for batches that have conv_id first and hold conversations in a row."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, itemgetter(0))


def as_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows in batches of ``size``."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
