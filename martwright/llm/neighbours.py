"""Approximate nearest neighbours by cosine, from randomly rotated one-bit codes.

Each vector is stored as the signs of its rotated difference from the centre of its cell, with
two correction scalars. Codes estimate inner products together with an error bound, and only
vectors whose bound reaches the best results so far are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.session import shared_dir

NEAREST = 5
QUERY_STEP = 50
#: Vectors that the cells' centres are drawn from, at most, and the number of cells.
CENTRES = 64
#: Cells in which a query looks for neighbours. Codes are cheap to read, and weakly clustered
#: vectors have neighbours in many cells, so all of them are searched unless fewer are asked for.
PROBES = CENTRES
#: Standard errors within which an estimate is trusted.
CERTAINTY = 3.0
BLOCK = 4096


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not null, not zero, all components finite."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(v.isNotNull() & (F.size(v) > 0) & ~bad & F.exists(v, lambda x: x != 0))


def rotation(size: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def encode(vectors: np.ndarray, centres: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cell, packed signs, length of the difference, and its inner product with its own code."""
    cell = (vectors @ centres.T - (centres * centres).sum(1) / 2).argmax(1)
    rest = (vectors - centres[cell]) @ turn
    length = np.sqrt((rest * rest).sum(1))
    overlap = np.abs(rest).sum(1) / np.sqrt(rest.shape[1]) / np.maximum(length, 1e-12)
    return cell, np.packbits(rest > 0, axis=1), length, np.where(length > 1e-12, overlap, 1.0)


def estimate(query: np.ndarray, centre: np.ndarray, codes: np.ndarray, length: np.ndarray, overlap: np.ndarray,
             turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of queries with coded vectors of one cell, and their error bounds."""
    size = turn.shape[0]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(size)
    turned = query @ turn
    found = (query @ centre)[:, None] + (turned @ signs.T) * (length / overlap)
    error = length * np.sqrt(np.maximum(1 - overlap ** 2, 0)) / overlap / np.sqrt(max(size - 1, 1))
    return found, CERTAINTY * error[None, :] + 1e-6


def nearest(rows: DataFrame, queries: DataFrame, count: int = NEAREST, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors of largest cosine found for each query.

    Both inputs have vec_id and embedding. Vectors that are null, zero or not finite take no part,
    nor do null ids or a query's own id. Vectors of another length than most of the sample's are left
    out, as they have no cosine with the rest. Equal scores are ranked by smaller id. Every vector is
    coded, and a query reads the ``probes`` cells nearest to it; tests hold recall above 0.9.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows = usable(rows.where("vec_id IS NOT NULL").select("vec_id", "embedding"))
    queries = usable(queries.where("vec_id IS NOT NULL").select("vec_id", "embedding"))
    # One vector for each slot of a hash, so the sample is bounded whatever the table's size.
    drawn = (rows.select(F.pmod(F.xxhash64("embedding"), F.lit(CENTRES * 16)).alias("slot"), "embedding")
             .groupBy("slot").agg(F.min("embedding").alias("embedding")).orderBy("slot").collect())
    schema = "query_id long, vec_id long, score double"
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = [len(r["embedding"]) for r in drawn]
    size = max(sorted(set(sizes)), key=sizes.count)
    sample = unit(np.array([r["embedding"] for r in drawn if len(r["embedding"]) == size], float))
    centres = sample[:CENTRES]
    for _ in range(10):
        cell = (sample @ centres.T - (centres * centres).sum(1) / 2).argmax(1)
        centres = np.stack([sample[cell == c].mean(0) if (cell == c).any() else centres[c] for c in range(len(centres))])
    turn = rotation(size)

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                cell, codes, length, overlap = encode(unit(np.array(frame["embedding"].tolist(), float)), centres, turn)
                yield frame.assign(cell=cell, code=[c.tobytes() for c in codes], length=length, overlap=overlap)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                vectors = unit(np.array(frame["embedding"].tolist(), float))
                near = np.argsort(-(vectors @ centres.T - (centres * centres).sum(1) / 2), 1, kind="stable")[:, :probes]
                yield frame.loc[frame.index.repeat(near.shape[1])].assign(cell=near.ravel())

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids = right["vec_id"].to_numpy()
            full = unit(np.array(right["embedding"].tolist(), float))
            codes = np.frombuffer(b"".join(right["code"]), np.uint8).reshape(len(right), -1)
            for at in range(0, len(left), 256):
                some = left.iloc[at:at + 256]
                asked = unit(np.array(some["embedding"].tolist(), float))
                guess, error = estimate(asked, centres[key[0]], codes, right["length"].to_numpy(), right["overlap"].to_numpy(), turn)
                guess[some["vec_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
                low = guess - error
                least = np.partition(low, -count, 1)[:, -count] if len(ids) > count else np.full(len(some), -np.inf)
                q, v = np.nonzero((guess + error >= least[:, None]) & (guess > -np.inf))
                score = np.clip((asked[q] * full[v]).sum(1), -1, 1)
                table = pd.DataFrame({"query_id": some["vec_id"].to_numpy()[q], "vec_id": ids[v], "score": score})
                found.append(table.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(count))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    vector = "vec_id long, embedding array<float>, cell int"
    coded = (rows.where(F.size("embedding") == size).mapInPandas(code, f"{vector}, code binary, length double, overlap double")
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))))
    coded = coded.checkpoint()
    # Cells are cut into blocks of bounded size, so that no task holds a whole cell.
    held = {r["cell"]: -(-r["count"] // BLOCK) for r in coded.groupBy("cell").count().collect()}
    blocks = F.element_at(F.create_map(*[F.lit(x) for pair in (held or {0: 1}).items() for x in pair]), F.col("cell"))
    coded = coded.withColumn("part", F.pmod("part", blocks).cast("int"))
    asked = (queries.where(F.size("embedding") == size).mapInPandas(spread, vector).where(blocks.isNotNull())
             .withColumn("part", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))))
    # So are the queries, each block of which meets each block of codes once.
    parts = max(1, -(-queries.count() // BLOCK))
    asked = asked.withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    coded = coded.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["cell", "part", "query_part"]
    found = asked.groupBy(*keys).cogroup(coded.groupBy(*keys)).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every fiftieth embedding, among all embeddings."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))
