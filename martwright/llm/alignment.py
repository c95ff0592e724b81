"""Which tokens of one tokenizer correspond to which tokens of another, over a whole corpus.

Two tokens are linked where their bytes end together. Each pair of linked tokens has an inverted
list of the documents that hold it, kept as bitmaps of 64 documents: one bitmap of the documents
and, for pairs that a document holds more than once, further planes with the binary digits of the
surplus. Counting bits gives corpus-wide counts, and the same bitmaps carry the counts back to the
documents.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from martwright.llm.byte_pairs import BYTE_PATTERN, byte_letters
from martwright.llm.pretokens import special_tokens, text_chunks
from martwright.session import shared_dir

#: Characters of text that are aligned together.
CHUNK_CHARS = 1_000_000

POSTINGS = ("row long, doc_id long, n_a long, n_b long, n_links long, groups string, "
            "a int, b int, plane int, bits long")


def byte_encoding(path: str) -> Encoding:
    """The byte-level tokenizer of a file, for which special strings are plain text.

    The ids of its tokens must follow the order in which they are merged, as they do in files of this kind.
    """
    with open(path, encoding="utf-8") as file:
        tokens, letters, special = json.load(file)["model"]["vocab"], byte_letters(), special_tokens(path)
    ranks = {bytes(letters[c] for c in token): i for token, i in tokens.items() if token not in special}
    return Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


class TwoTokenizers:
    """A byte-level tokenizer (A) and a SentencePiece model (B), with the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        self.encoding = byte_encoding(byte_file)
        tokens = range(self.encoding.max_token_value + 1)
        self.bytes_a = pa.array([self.encoding.decode_single_token_bytes(i) for i in tokens], pa.binary())
        self.model = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_b = pa.array([bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode()
                                 for i, p in enumerate(pieces)], pa.binary())
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)], pa.string())

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For A and for B: ids of all texts in a row, and where each text's begin (one more entry than texts).

        Every text is encoded behind a space, which B adds by itself.
        """
        return _joined([self.encoding.encode_ordinary(" " + t) for t in texts]), _joined(self.model.encode(texts, num_threads=1))


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.array(i, np.int64) for i in ids]), np.cumsum([0, *map(len, ids)])


def _spelled(table: pa.Array, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The joined entries of some ids, and where each begins (one more offset than ids)."""
    found = table.take(pa.array(ids))
    data = found.buffers()[2]
    return data.to_pybytes() if data else b"", np.frombuffer(found.buffers()[1], np.int32)[:len(ids) + 1]


def _faithful(table: pa.Array, ids: np.ndarray, bounds: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether each text's tokens spell exactly that text."""
    data, offsets = _spelled(table, ids)
    at = offsets[bounds]
    return np.array([data[s:e] == text for s, e, text in zip(at[:-1], at[1:], texts)], bool)


def bitmaps(rows: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> list[np.ndarray]:
    """row, a, b, plane and bits for links (a, b) of rows: bit i of ``bits`` stands for row + i.

    Plane 0 marks the rows that hold a pair; plane k marks rows whose further links of that pair
    have binary digit k - 1 set. Ids are smaller than ``size``.
    """
    first = rows[0] & ~63 if len(rows) else 0
    pair = a * size + b
    # Ordered by block of 64 rows, then by pair, then by row.
    blocks, place = np.divmod(rows - first, 64)
    keys, counts = np.unique((blocks * size * size + pair) * 64 + place, return_counts=True)
    planes, surplus, digit = [(keys, 0)], counts - 1, 0
    while (surplus >> digit).any():
        planes.append((keys[(surplus >> digit) & 1 == 1], digit + 1))
        digit += 1
    found = []
    for held, plane in planes:
        group = held >> 6
        starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(held) else np.zeros(0, np.int64)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (held & 63).astype(np.uint64), starts) if len(held) else np.zeros(0, np.uint64)
        block, pair = np.divmod(group[starts], size * size)
        found.append((first + block * 64, pair // size, pair % size, np.full(len(starts), plane), bits.view(np.int64)))
    return [np.concatenate(column) for column in zip(*found)]


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per document with its tokens side by side, and rows with the bitmaps of linked pairs.

    Document rows have ``row`` (a number), doc_id, n_a, n_b, n_links and ``groups``: the texts' tokens
    cut wherever tokens of both end, as ``a1,a2|b1;a3|b2,b3``. Every token has bytes, so each group
    has one link, between its last tokens. Rows of bitmaps have row, a, b, plane and bits, see
    ``bitmaps``. All other columns are null.

    Texts are encoded behind a space. Null and empty texts, and texts that a tokenizer cannot spell
    again, have no tokens. Repeated rows and null ids give one row each. Columns other than doc_id
    and text are not read.
    """
    fields = [f.split()[0] for f in POSTINGS.split(", ")]
    types = dict(zip(fields, [pa.int64()] * 5 + [pa.string()] + [pa.int32()] * 3 + [pa.int64()]))

    def rows_of(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f], types[f]) if f in columns else pa.nulls(n, types[f]) for f in fields], fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = TwoTokenizers(byte_file, piece_file)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, texts in text_chunks(batch["text"].to_pylist(), CHUNK_CHARS):
                counts, groups, links = _align(both, texts)
                yield rows_of(row=row + np.arange(len(texts)), doc_id=batch["doc_id"].slice(first, len(texts)),
                              n_a=counts[0], n_b=counts[1], n_links=counts[2], groups=groups)
                text, a, b = links
                yield rows_of(**dict(zip(("row", "a", "b", "plane", "bits"), bitmaps(row + text, a, b, both.size))))
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, POSTINGS)


def _align(both: TwoTokenizers, texts: list[str]) -> tuple[list[np.ndarray], list[str], tuple[np.ndarray, ...]]:
    """(tokens of A, of B and links of each text), groups of each text, (text, a, b) of each link."""
    (a, bounds_a), (b, bounds_b) = both.encode(texts)
    raw = [(" " + t).encode() for t in texts]
    fits = _faithful(both.bytes_a, a, bounds_a, raw) & _faithful(both.bytes_b, b, bounds_b, raw) & np.array([t != "" for t in texts])
    n_a, n_b = np.diff(bounds_a), np.diff(bounds_b)
    a, b = a[np.repeat(fits, n_a)], b[np.repeat(fits, n_b)]
    n_a, n_b = n_a * fits, n_b * fits
    # The kept texts are equally long in both, so places in their joined bytes can be compared.
    _, ends_a = _spelled(both.bytes_a, a)
    _, ends_b = _spelled(both.bytes_b, b)
    in_a, in_b = np.zeros(ends_a[-1] + 1, bool), np.zeros(ends_b[-1] + 1, bool)
    in_a[ends_a[1:]], in_b[ends_b[1:]] = True, True
    last_a, last_b = in_b[ends_a[1:]], in_a[ends_b[1:]]
    text = np.repeat(np.arange(len(texts)), n_a)[last_a]
    # Both tokens' numbers are written group by group, A's before B's.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + (np.cumsum(sizes_b) - sizes_b)[group_a]] = a + both.size * last_a
    order[np.arange(len(b)) + np.cumsum(sizes_a)[group_b]] = b + 2 * both.size * last_b
    data, offsets = _spelled(both.written, order)
    at = offsets[np.cumsum(np.concatenate(([0], n_a + n_b)))]
    groups = [str(data[s:max(e - 1, s)], "ascii") for s, e in zip(at[:-1], at[1:])]
    return [n_a, n_b, np.bincount(text, minlength=len(texts))], groups, (text, a[last_a], b[last_b])


def pair_counts(postings: DataFrame) -> DataFrame:
    """(a, b, n_docs, count) of each pair of linked tokens: documents that hold it, and its links.

    Of two tokens that end together one ends with the other's bytes, so there are at most as many
    pairs as the two vocabularies have bytes, whatever the size of the corpus.
    """
    held = F.bit_count("bits").cast("long")
    return postings.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, held)).alias("n_docs"),
        F.sum(held * F.expr("shiftleft(1L, greatest(plane - 1, 0))")).alias("count"))


def _return(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of (links with a best count, counts of links) for the rows that bitmaps mark."""
    for batch in batches:
        row, plane, bits, count, best = (batch[c].to_numpy(zero_copy_only=False) for c in ("row", "plane", "bits", "count", "best"))
        marks = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        entry, place = np.nonzero(marks)
        links = np.left_shift(np.int64(1), np.maximum(plane - 1, 0).astype(np.int64))
        rows, index = np.unique(row[entry] + place, return_inverse=True)
        sums = np.zeros((2, len(rows)), np.int64)
        np.add.at(sums[0], index, (links * best)[entry])
        np.add.at(sums[1], index, (links * count)[entry])
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sums[0]), pa.array(sums[1])], ["row", "n_best", "count_sum"])


def link_scores(postings: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) of each row with links.

    ``count_sum`` adds up the corpus-wide counts of the row's links; ``n_best`` are those links whose
    count is the highest of any pair with the same b. ``postings`` must be a stored table.
    """
    counts = pair_counts(postings)
    judged = counts.withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("b"))).cast("int"))
    scored = postings.where("a IS NOT NULL").join(F.broadcast(judged.drop("n_docs")), ["a", "b"])
    return (scored.select("row", "plane", "bits", "count", "best")
            .mapInArrow(_return, "row long, n_best long, count_sum long")
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, to carry a model from one to the other.

    A high share of best links means that the document's tokens have settled counterparts.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    path = f"{shared_dir(spark)}/alignment-{uuid.uuid4().hex}"
    aligned = align_texts(spark.read.parquet(f"{folder}/documents.parquet"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    postings = spark.read.parquet(path)
    rows = postings.where("a IS NULL").join(link_scores(postings), "row", "left")
    return rows.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
                       F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
