"""Mixes documents from several sources to target weights by Pareto order sampling.

Every document of a source is first taken as many whole times as the target certainly needs.
What is then missing is drawn without replacement: documents are ranked by random odds divided
by their odds of inclusion, and taken in that order until the source's words are met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.keys import dense_keys

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own words, and so does a document.
MOST_COPIES = 3
#: Ranks of a source are added up in so many parts, so that no task holds a whole source.
PARTS = 4096
#: A document of this many words has half the inclusion odds of a very long one.
HALF_ODDS_WORDS = 20
SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.lit(0)).otherwise(
        F.size(F.split(trimmed, "[ \\x09-\\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to (source, source_size): a share of all words by weight, capped.

    What a capped source cannot take is shared out again among the others by weight until no
    source is above its cap. Each pass reads one row of sums; passes stop when no cap is new.
    """
    named = dense_keys(sizes, [F.col("source").isNull(), "source"], "_place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    named = named.withColumn("_weight", weight)
    total = named.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1
    while True:
        full = F.col("source_size") * most <= F.col("_weight") * level
        row = named.agg(F.sum(F.when(full, F.col("source_size") * most).otherwise(0)).alias("held"),
                        F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("open"),
                        F.count_if(full).alias("full")).first()
        if row["full"] == before or not row["open"]:
            break
        before, level = row["full"], (total - row["held"]) / row["open"]
    return named.select("source", "source_size", F.least(F.col("source_size") * float(most), F.col("_weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) of each row of ``docs``.

    ``copies`` says how often the mix holds the document and ``taken`` is copies times size. A
    source's taken words differ from its target by at most one of its documents. Texts without
    words are never taken. Null sources form one source, the last. Null ids and repeated rows
    are rows of their own; of equal rows, any may be the one taken. The draw depends on ids,
    texts and ``seed`` only. Other columns are not read.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("_draw"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    # Sources are few beside documents, but unbounded: Spark picks the join by their size.
    rows = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    certain = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    chance = (F.shiftrightunsigned("_draw", 12) + 0.5) / float(1 << 52)
    # All inclusion odds of a source share a factor that leaves the order as it is.
    rank = chance / (1 - chance) * (F.col("size") + HALF_ODDS_WORDS) / F.greatest("size", F.lit(1))
    rows = (rows.withColumn("_certain", certain).withColumn("_rank", rank / (1 + rank))
            .withColumn("_part", F.floor(F.col("_rank") * PARTS)))
    parts = rows.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_source"), F.col("_part").alias("_of"),
                         F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of")))
    within = Window.partitionBy("source", "_part").orderBy("_rank", "_draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    drawn = (F.col("size") > 0) & (reached <= F.col("target") - F.col("_certain") * F.col("source_size"))
    copies = F.when(F.col("size") > 0, F.col("_certain") + drawn.cast("int")).otherwise(0).cast("long")
    return (rows.withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training mix with weighted sources takes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
