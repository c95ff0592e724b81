"""Prepares a training corpus from raw documents, in five stages that each store their result.

Languages are identified, near-duplicates and repeated passages removed, sources mixed to their
weights, and what is left is encoded.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.byte_pairs import encode_documents
from martwright.llm.languages import UNKNOWN, fit_on, label_documents
from martwright.llm.mixing import mix_sources
from martwright.llm.ngram_join import similar_groups
from martwright.llm.repeats import remove_repeats
from martwright.session import shared_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the language found.

    Null texts and texts without letters go, as do rows without an id, which later stages need.
    """
    docs = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    found = label_documents(docs, fit_on(docs)).where(F.col("lang_pred") != UNKNOWN).select("doc_id", "lang_pred")
    return docs.join(found, "doc_id").withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    kept = similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents hold; texts of which nothing is left go.

    A cut can split a character of several bytes; its remaining bytes go too, and so do
    replacement characters (U+FFFD) of texts that are cut.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", "")
    cut = remove_repeats(docs).where("n_removed > 0").select("doc_id", text.alias("left"))
    found = docs.join(cut, "doc_id", "left").withColumn("text", F.coalesce("left", "text")).where("trim(text) <> ''")
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so copies share an id."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").cast("int").alias("copies"))
    repeated = docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids) of every document of the mix."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), decode=False).select("doc_id", "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
