"""Documents whose sets of word shingles are similar, found with PartEnum signatures.

Two sets link when their Jaccard similarity reaches 0.8. Sets of a similar size then differ in
a bounded number of shingles. For each size band the domain of shingles is cut into groups of
partitions, so many that at least one group differs in fewer partitions than it has; a
signature states what a set holds in one subset of a group's partitions, and similar sets share
one. Partitions in which a set holds nothing say nothing, so they give no signature. A set
with too few telling groups for the guarantee is cut again in another way.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.components import connected_components
from martwright.llm.words import chunks, distinct_shingles, mix
from martwright.session import passing_folder, shared_dir, store

#: Similar sets share at least 80 in 100 shingles of their union.
SHARED, OF = 80, 100
#: Partitions in a group, and how many of them may differ in the group that must agree.
PARTITIONS, DIFFER = 2, 1
SUBSETS = list(combinations(range(PARTITIONS), PARTITIONS - DIFFER))
#: Ways to cut the domain before single shingles serve as signatures.
CUTS = 12
#: Holders that the unsettled signatures have on average, above which hubs are compared before all pairs.
MANY = 16
#: Buckets of the parities that rule out pairs, and the columns of 64 bits that hold them. As fields and not as an
#: array they keep the condition of a join short enough for the JVM to compile, which makes it 15 times faster.
PARITIES = 2048
WORDS = [f"p{i}" for i in range(PARITIES // 64)]
DESCRIBED = f"doc_id long, n_shingles long, node long, parities struct<{', '.join(f'{w}: long' for w in WORDS)}>"


def _size_bands() -> tuple[np.ndarray, np.ndarray]:
    """The smallest size in each band (and one past the last), and the groups that each band needs."""
    lows, groups = [1], []
    while lows[-1] < 1 << 40:
        low = lows[-1]
        lows.append(max(low + 1, math.ceil(low * (OF / SHARED) ** 2)))
        top = lows[-1] - 1
        need = _most_differences(top, top * OF // SHARED) // (DIFFER + 1) + 1
        groups.append(need)
        for n in range(need, need + 3 + need // 2, 1 + need // 200):
            empty = math.exp(-top / (n * PARTITIONS))
            telling = sum(math.comb(PARTITIONS, k) * empty ** k * (1 - empty) ** (PARTITIONS - k)
                          for k in range(PARTITIONS - DIFFER))
            if n * telling - 2 * math.sqrt(n * telling * (1 - telling)) >= need:
                groups[-1] = n
                break
    return np.array(lows), np.array(groups)


def _most_differences(a, b):
    """Shingles in only one of two similar sets of sizes a and b, at most."""
    return (a + b) * (OF - SHARED) // (OF + SHARED)


LOWS, GROUPS = _size_bands()
BAND_BITS = 127


def _in_band(marks: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Signatures that tell their size band in the lowest bits."""
    return (marks & ~np.uint64(BAND_BITS)) | band.astype(np.uint64)


def signatures(text: np.ndarray, shingles: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) such that any two similar sets share a signature.

    A set takes part in its own size band, and in the one below if a similar set can lie there.
    """
    sizes = np.bincount(text, minlength=texts)
    own = np.searchsorted(LOWS, sizes, "right") - 1
    found = []
    below = (sizes > 0) & (own > 0) & (-(-sizes * SHARED // OF) < LOWS[own])
    for members, band, partner in ((sizes > 0, own, sizes * OF // SHARED), (below, own - 1, LOWS[own] - 1)):
        need = _most_differences(sizes, partner) // (DIFFER + 1) + 1
        for cut in range(CUTS + 1):
            if not members.any():
                break
            inside = members[text]
            doc, values = text[inside], mix(shingles[inside] + np.uint64((cut + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            tag = mix(((band.astype(np.uint64) << np.uint64(8)) | np.uint64(cut)) + np.uint64(1))
            if cut == CUTS:
                found.append((doc, _in_band(mix(values ^ tag[doc]), band[doc])))
                break
            slots = np.where(members, GROUPS[band] * PARTITIONS, 0)
            first = np.cumsum(slots) - slots
            slot = first[doc] + (((values >> np.uint64(32)) * slots[doc].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            total = int(slots.sum())
            held = np.bincount(slot, minlength=total).reshape(-1, PARTITIONS)
            inner = mix(values)
            # Sums modulo 2**64 from two exact sums of halves.
            sums = (np.bincount(slot, (inner & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
                    + (np.bincount(slot, (inner >> np.uint64(32)).astype(float), total).astype(np.uint64) << np.uint64(32)))
            sums = sums.reshape(-1, PARTITIONS)
            group_text = np.repeat(np.arange(texts), slots // PARTITIONS)
            group = np.arange(len(group_text)) - (first // PARTITIONS)[group_text]
            for k, subset in enumerate(SUBSETS):
                some = held[:, subset].sum(1) > 0
                where = tag[group_text] + (group * len(SUBSETS) + k).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                marks = mix(sums[:, subset].sum(1, dtype=np.uint64)[some] ^ mix(where[some]))
                found.append((group_text[some], _in_band(marks, band[group_text[some]])))
            telling = np.bincount(group_text[(held == 0).sum(1) < PARTITIONS - DIFFER], minlength=texts)
            members = members & (telling < need)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _set_keys(text: np.ndarray, shingles: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and two 64-bit hashes of each text's set."""
    sizes = np.bincount(text, minlength=texts)
    ends = np.cumsum(sizes)
    keys = []
    for salt in (1, 2):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(salt << 57)))))
        keys.append(mix(sums[ends] - sums[ends - sizes]).view(np.int64))
    return sizes, *keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles, node, parities of each document."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            text, shingles = distinct_shingles(chunk)
            sizes, nodes, _ = _set_keys(text, shingles, chunk.texts)
            words = _parities(text, shingles, chunk.texts).view(np.int64)
            parities = pa.StructArray.from_arrays([pa.array(x) for x in words.T], WORDS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(chunk.first, chunk.texts), pa.array(sizes), pa.array(nodes), parities],
                                             ["doc_id", "n_shingles", "node", "parities"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """signature, node of each distinct set of this partition."""
    seen: set[int] = set()
    for batch in batches:
        for chunk in chunks(batch["text"]):
            text, shingles = distinct_shingles(chunk)
            _, nodes, _ = _set_keys(text, shingles, chunk.texts)
            new = np.zeros(chunk.texts, bool)
            for i, node in enumerate(nodes.tolist()):
                if node not in seen:
                    seen.add(node)
                    new[i] = True
            fresh = new[text]
            if fresh.any():
                text, marks = signatures(text[fresh], shingles[fresh], chunk.texts)
                yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(nodes[text])], ["signature", "node"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and shingles of the documents whose set is the wanted one."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            text, shingles = distinct_shingles(chunk)
            sizes, nodes, _ = _set_keys(text, shingles, chunk.texts)
            wanted = nodes == batch["wanted"].to_numpy()[chunk.first:chunk.first + chunk.texts]
            arrays = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32),
                                              pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), arrays], ["node", "shingles"]).filter(pa.array(wanted))


def _parities(text: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """Whether each of PARITIES buckets holds an odd number of a set's shingles, as packed bits."""
    bucket = (mix(shingles) % np.uint64(PARITIES)).astype(np.int64)
    odd = np.bincount(text * PARITIES + bucket, minlength=texts * PARITIES) & 1
    return np.packbits(odd.astype(bool).reshape(-1, PARITIES), axis=1)


def _may_link(size: str, other_size: str, parities: str, other_parities: str) -> Column:
    """Whether sizes and parities leave it open that two sets are similar.

    Every bucket of unequal parity holds a shingle of only one set.
    """
    a, b = F.col(size), F.col(other_size)
    unequal = [F.bit_count(F.col(parities)[w].bitwiseXOR(F.col(other_parities)[w])) for w in WORDS]
    near = F.least(a, b) * OF >= F.greatest(a, b) * SHARED
    return near & (reduce(add, unequal) * (OF + SHARED) <= (a + b) * (OF - SHARED))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of different nodes, the smaller one first."""
    return (pairs.where("node <> other")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _shared(marks: DataFrame) -> DataFrame:
    """signature, node, a, c: marks whose signature several sets hold, and two leaders drawn anew for each signature.

    Marks are dealt out by signature once, for the leaders and for all holders.
    """
    marks = marks.repartition("signature")
    leader = F.xxhash64("signature", "node")
    groups = marks.groupBy("signature").agg(F.min_by("node", leader).alias("a"), F.max_by("node", leader).alias("c"))
    return marks.join(groups.where("a <> c"), "signature")


def _unsettled(marks: DataFrame, components: DataFrame) -> DataFrame:
    """signature, node, component, held: marks whose signature is held by ``held`` sets of several components."""
    known = marks.distinct().join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = known.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("held"))
    return known.join(several.where("x <> y").select("signature", "held"), "signature")


def _hubs(left: DataFrame) -> DataFrame:
    """Pairs of each set with the holder of its signatures that shares most in their size band.

    Where many copies resemble only their original, that is the original.
    """
    left = left.withColumn("band", F.col("signature").bitwiseAND(BAND_BITS))
    reach = left.groupBy("node", "band").agg(F.sum("held").alias("reach"))
    hubs = left.join(reach, ["node", "band"]).groupBy("signature").agg(F.max(F.struct("reach", "node", "component")).alias("hub"))
    met = left.join(hubs, "signature").where("component <> hub.component")
    return _ordered(met.select("node", F.col("hub.node").alias("other")))


def _all_pairs(left: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every pair of sets of two components that share a signature and may be similar.

    Sets that share a long phrase share signatures too, so pairs are ruled out where they meet, before they take any room.
    """
    # A number of partitions keeps Spark from merging them: few bytes meet in very many pairs.
    held = left.join(sizes, "node").select("signature", "node", "component", "size", "parities")
    held = held.repartition(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), "signature")
    others = held.select("signature", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "parities")))
    met = held.join(others, "signature").where("node < other_node AND component <> other_component")
    met = met.where(_may_link("size", "other_size", "parities", "other_parities"))
    return met.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to; documents link when their sets of
    shingles have a Jaccard similarity of 0.8 or more, which is checked on the whole sets. Null and
    empty texts have no shingles and link with nothing. Repeated rows belong together; a null id
    is never the smallest unless a group has no other. Other columns are not read. ``docs``
    should be a stored table, as it is read several times.

    Sets are first compared with few leaders of each signature. That joins most groups; then every
    pair that shares a signature and still lies in two components is compared, so no link that
    joins two groups is missed.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/groups-{uuid.uuid4().hex}"

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return store(frame, f"{folder}/{name}")

    rows = docs.select("doc_id", "text")
    described = stored(rows.mapInArrow(_describe, DESCRIBED), "described")
    sizes = stored(described.where("n_shingles > 0").groupBy("node").agg(
        F.max("n_shingles").alias("size"), F.min("doc_id").alias("doc_id"), F.first("parities").alias("parities")), "sizes")
    of_a, of_b = (sizes.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}"), F.col("parities").alias(x)) for n, x in ("ax", "by"))

    def links_among(pairs: DataFrame, name: str) -> DataFrame:
        # Whole sets take as much room as the texts, so only those that the parities leave are built, and they go at once.
        with passing_folder(spark) as passing:
            left = pairs.join(of_a, "a").join(of_b, "b").where(_may_link("size_a", "size_b", "x", "y"))
            left = store(left.select("a", "b", "size_a", "size_b"), f"{passing}/pairs")
            wanted = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sizes, "node")
            wanted = store(wanted.select("doc_id", F.col("node").alias("wanted")), f"{passing}/wanted")
            held = rows.join(wanted, "doc_id").select("text", "wanted")
            sets = store(held.mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"]), f"{passing}/sets")
            both = (left.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
                    .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
            common = F.size(F.array_intersect("x", "y"))
            similar = common * OF >= (F.col("size_a") + F.col("size_b") - common) * SHARED
            return stored(both.where(similar).select("a", "b"), f"{name}-links")

    # Similar sets share many signatures, so most meet through leaders, directly or through sets similar to both.
    marks = stored(_shared(rows.mapInArrow(_sign, "signature long, node long")), "marks")
    links = links_among(_ordered(marks.select("node", F.explode(F.array("a", "c")).alias("other"))), "drawn")
    turn = 0
    while True:
        components = connected_components(links)
        marks = stored(_unsettled(marks.select("signature", "node"), components), f"unsettled-{turn}")
        count, pairs = marks.agg(F.count("*"), F.sum("held")).first()
        if not count:
            break
        if pairs > MANY * count:
            found = links_among(_hubs(marks), f"hubs-{turn}")
            turn += 1
            if not found.isEmpty():
                links = links.unionByName(found)
                continue
        links = links.unionByName(links_among(_all_pairs(marks, sizes.select("node", "size", "parities")), "rest"))
        components = connected_components(links)
        break
    classes = described.drop("parities").join(components, "node", "left").withColumn("_class", F.coalesce("component", "node"))
    first = classes.where("n_shingles > 0").groupBy("_class").agg(F.min("doc_id").alias("_first"))
    found = F.when(F.col("n_shingles") > 0, F.col("_first")).otherwise(F.col("doc_id"))
    return classes.join(first, "_class", "left").select("doc_id", "n_shingles", found.alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, to keep one of each."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
