"""Token counts of documents without encoding them: pieces are counted once per distinct pre-token.

Each task lists the distinct pre-tokens of a chunk of documents, counts the pieces of each once,
joins the counts to the pre-tokens of every document by position and sums them. No ids are kept
and nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from martwright.llm.pretokens import pre_tokens, special_tokens, text_chunks

#: How the lower-casing word tokenizer splits normalised text; white space is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
TOKEN_LIMIT = 2048


def piece_sums(texts: list[str], tokenizer: Tokenizer, specials: list[str]) -> np.ndarray:
    """Tokens of each text."""
    def normalise(text: str) -> str:
        return text.lower() if text.isascii() else tokenizer.normalizer.normalize_str(text)

    held = pre_tokens(texts, WORD_PATTERN, specials, normalise)
    pieces = np.array([len(e) for e in tokenizer.encode_batch_fast(held.distinct, add_special_tokens=False)], np.int64)
    sums = np.concatenate(([0], np.cumsum(pieces[held.index]))) if len(held.index) else np.zeros(1, np.int64)
    return sums[held.bounds[1:]] - sums[held.bounds[:-1]]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each row of ``docs``.

    A null text counts as empty and has no tokens. Repeated rows and null ids give one row each.
    Special tokens are not added; their strings inside a text count as one token. Columns other
    than doc_id and text are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, specials = Tokenizer.from_file(tokenizer_file), list(special_tokens(tokenizer_file))
        for batch in batches:
            for first, texts in text_chunks(batch["text"].to_pylist()):
                tokens = piece_sums(texts, tokenizer, specials)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, to plan context lengths and training budgets."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
