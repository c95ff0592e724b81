"""Exact removal of repeated byte strings across documents, as a suffix array would show them.

A suffix array puts equal strings side by side. Here only the places where a repeat can begin
are compared: anchors, chosen by content so that any two equal strings of WIDTH bytes hold the
same anchor at the same offset. Equal surroundings of an anchor repeat as a whole; where they
differ, groups of neighbouring strings are compared, and single strings only where groups differ.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.words import Chunk, chunks, hash_words, mix
from martwright.session import shared_dir, store

#: Bytes of a repeated string.
WIDTH = 100
#: Bytes whose hash makes an anchor.
GRAM = 36
#: Bytes of a string that can stand before its anchor.
BEFORE = WIDTH - GRAM
#: Neighbouring strings that are compared as one before they are compared singly.
STEP = 13
#: Bytes of remaining text that are handed on at once.
CUT_BYTES = 1 << 23
#: Stands for a null id, which comes before all others.
NO_ID = -(1 << 63)
PLACE = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("doc", pa.int64()), ("row", pa.int64()),
                   ("place", pa.int32()), ("stop", pa.int32())])


def anchors(chunk: Chunk, width: int = WIDTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of the least gram of every string of ``width`` bytes; of equal ones the first."""
    n = len(chunk.data)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n - gram + 1)
    hashes = hash_words(chunk.data, at, at + gram)
    span = width - gram + 1
    # The least of each span by doubling: spans of 1, 2, 4, ... and two of them for the rest.
    best, held = at.copy(), 1
    while held < span:
        step = min(held, span - held)
        a, b = best[:len(best) - step], best[step:]
        best = np.where(hashes[b] < hashes[a], b, a)
        held += step
    starts = np.arange(len(best))
    text = np.searchsorted(chunk.offsets, starts, "right") - 1
    inside = starts + width <= chunk.offsets[text + 1]
    found = np.unique(best[inside])
    return found, hashes[found]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """anchor, context, doc, row, place, stop: every anchor's place, and the end of the strings around it."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            at, hashes = anchors(chunk)
            if len(at):
                text = np.searchsorted(chunk.offsets, at, "right") - 1
                base = chunk.offsets[text]
                start, stop = np.maximum(at - BEFORE, base), np.minimum(at + WIDTH, chunk.offsets[text + 1])
                around = mix(hash_words(chunk.data, start, stop) + (at - start).astype(np.uint64))
                yield _places(batch, chunk, text, hashes, around, at - base, stop - base)


def _places(batch: pa.RecordBatch, chunk: Chunk, text: np.ndarray, anchor: np.ndarray, context: np.ndarray,
            place: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    owner = pa.array(chunk.first + text)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), batch["doc_id"].take(owner).fill_null(NO_ID),
         batch["row"].take(owner), pa.array(place, pa.int32()), pa.array(stop, pa.int32())], PLACE.names)


def _listed(batch: pa.RecordBatch) -> Iterator[tuple[Chunk, np.ndarray, np.ndarray, np.ndarray]]:
    """Each chunk with the text, place and stop of its listed parts; both count from the chunk's begin."""
    for chunk in chunks(batch["text"]):
        parts = batch["parts"].slice(chunk.first, chunk.texts)
        text = np.repeat(np.arange(chunk.texts), parts.value_lengths().to_numpy())
        place, stop = (parts.flatten().field(name).to_numpy() + chunk.offsets[text] for name in ("place", "stop"))
        yield chunk, text, place, stop


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings around each listed anchor in groups of STEP neighbours: first their common bytes, then all their bytes.

    Strings belong to a group by their distance from the anchor, so equal ones are in groups with equal common bytes.
    """
    near = np.arange(0, BEFORE + 1, STEP)
    far = np.minimum(near + STEP - 1, BEFORE)
    for batch in batches:
        for chunk, text, at, _ in _listed(batch):
            low, high = chunk.offsets[text][:, None], chunk.offsets[text + 1][:, None]
            at = at[:, None]
            start, stop = np.maximum(at - far, low), np.minimum(at - near + WIDTH, high)
            some = stop - start >= WIDTH
            if some.any():
                common = hash_words(chunk.data, (at - near)[some], (at - far + WIDTH)[some])
                whole = hash_words(chunk.data, start[some], stop[some])
                group = np.broadcast_to(near, some.shape)[some].astype(np.uint64)
                text, base = (np.broadcast_to(x, some.shape)[some] for x in (text[:, None], low))
                yield _places(batch, chunk, text, mix(common + group), mix(whole + (at - start)[some].astype(np.uint64)),
                              start[some] - base, stop[some] - base)


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of WIDTH bytes in the listed parts of texts, by two hashes."""
    for batch in batches:
        for chunk, _, place, stop in _listed(batch):
            counts = stop - place - WIDTH + 1
            starts = np.unique(np.repeat(place - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
            if len(starts):
                text = np.searchsorted(chunk.offsets, starts, "right") - 1
                first, second = (hash_words(d, starts, starts + WIDTH) for d in (chunk.data, chunk.data ^ np.uint8(0xA5)))
                base = chunk.offsets[text]
                yield _places(batch, chunk, text, first, second, starts - base, starts - base + WIDTH)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_bytes, n_removed, n_spans, kept (bytes) of each text without its listed parts."""
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        texts, first, held, found = batch["text"].cast(pa.binary()), 0, 0, []
        for i, parts in enumerate(batch["parts"]):
            data = texts[i].as_py() or b""
            removed = spans = 0
            if parts.is_valid:
                whole = np.frombuffer(data, np.uint8)
                place, stop = (parts.values.field(name).to_numpy() for name in ("place", "stop"))
                marks = np.bincount(place, minlength=len(whole) + 1) - np.bincount(stop, minlength=len(whole) + 1)
                gone = np.cumsum(marks)[:-1] > 0
                removed, spans = int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = whole[~gone].tobytes()
            else:
                kept = data
            found.append((len(data), removed, spans, kept))
            held += len(kept)
            if held > CUT_BYTES or i == len(texts) - 1:
                columns = [pa.array(x, t) for x, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(found)), *columns,
                                                  batch["row"].slice(first, len(found))], ["doc_id", *names, "row"])
                first, held, found = i + 1, 0, []


def _later(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places to look at more closely, and all places but the first of each (anchor, context).

    Only first places of a context can hold a string's first occurrence, and only where their
    anchor has several contexts can it have others.
    """
    first = places.groupBy("anchor", "context").agg(
        F.min(F.struct("doc", "row", "place", "stop")).alias("first"), F.count("*").alias("n"))
    # One row a key on one side, so Spark can split the places of a frequent string over tasks.
    later = (places.join(first.where("n > 1").select("anchor", "context", "first"), ["anchor", "context"])
             .where(F.struct("doc", "row", "place", "stop") != F.col("first")))
    mixed = first.groupBy("anchor").count().where("count > 1").select("anchor")
    return first.join(mixed, "anchor").select("first.row", "first.place", "first.stop"), later.select("row", "place", "stop")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes) and row (a number) of each row.

    Every byte goes that lies in a string of WIDTH bytes which also starts earlier: in a smaller
    doc_id, or earlier in the same text. Null ids come first; rows with equal ids follow each other
    in the order of the table. Null texts are empty. Texts are judged as they came in. ``docs`` must
    be a stored table, as its rows are read again and told apart by their place.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    place = "anchor long, context long, doc long, row long, place int, stop int"
    # Most anchors occur once. They are told by their hashes alone, so only the others' places are kept.
    # The places of an anchor are compared in all columns, so that both sides of the join share one shuffle of them.
    marked = rows.mapInArrow(_mark, place).repartition("anchor")
    columns = [c for c in PLACE.names if c != "anchor"]
    ends = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("most", F.max))]
    repeated = marked.groupBy("anchor").agg(*ends).where(" OR ".join(f"least_{c} <> most_{c}" for c in columns)).select("anchor")
    folder = f"{shared_dir(spark)}/repeats-{uuid.uuid4().hex}"
    kept = store(marked.join(repeated, "anchor").select(*PLACE.names), f"{folder}/anchors")

    def parts(places: DataFrame) -> DataFrame:
        return places.groupBy("row").agg(F.collect_list(F.struct("place", "stop")).alias("parts"))

    def closer(places: DataFrame, look, name: str) -> DataFrame:
        found = rows.join(parts(places), "row").select("doc_id", "text", "row", "parts").mapInArrow(look, place)
        return store(found, f"{folder}/{name}")

    # Where an anchor has different surroundings, groups of strings are compared, and single strings at last.
    # Each step is stored, so that its shuffle files are gone before the next one begins.
    differing, around = _later(kept)
    around = store(around, f"{folder}/later-anchors")
    differing, grouped = _later(closer(differing, _group, "groups"))
    grouped = store(grouped, f"{folder}/later-groups")
    _, single = _later(closer(differing, _spell, "strings"))
    single = store(single, f"{folder}/later-strings")
    around = around.withColumn("place", F.greatest(F.col("place") - BEFORE, F.lit(0))).where(F.col("stop") - F.col("place") >= WIDTH)
    gone = store(parts(around.unionByName(grouped).unionByName(single)), f"{folder}/gone")
    return rows.join(gone, "row", "left").select("doc_id", "text", "row", "parts").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, row long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
