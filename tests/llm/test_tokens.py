"""Token counts, ids and decoded texts equal those of the tokenizers library."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm.byte_pairs import encode_documents, encoding_digests
from martwright.llm.token_counts import count_tokens, document_token_counts

# Made up for the test: odd spacing, special strings, mixed scripts, long runs and broken words.
ODD = ["", None, " ", "a", "  two  spaces \n\n\t end  ", "don't WON'T we'll I'd 's", "x<|endoftext|> y <|startoftext|>z<|endoftext|>",
       "Straße ΣΟΦΟΣ İstanbul ﬁ é 日本語テスト 🙂🙂", "a" * 5000, "aaaaaaa aaaaa aaaaaaaaaaa", "12345 67.89 \x1c\x1d  x",
       "!!!???... --- ###", "\u0000nul", "antidisestablishmentarianism hippopotomonstrosesquipedaliophobia"] * 2


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame([(i if i % 5 else None, t, "x", 1) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, ids string, n_tokens int")


def test_counts_of_odd_texts(odd_docs):
    exact = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = sorted((len((t or "").encode()), len(exact.encode(t or "", add_special_tokens=False).ids)) for t in ODD)
    got = count_tokens(odd_docs, tokenizer("word_bpe_49k.json"), limit=3).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 3) for r in got)
    assert count_tokens(odd_docs.limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_counts_of_all_documents(spark, sf001):
    exact = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: r.n_tokens for r in document_token_counts(spark, sf001).collect()}
    assert got == {i: len(exact.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def test_ids_and_round_trip_of_odd_texts(odd_docs):
    exact = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = encode_documents(odd_docs, tokenizer("byte_bpe_50k.json")).collect()
    want = [(exact.encode(t or "", add_special_tokens=False).ids, t or "") for t in ODD]
    assert sorted((r.ids, r.decoded) for r in got) == sorted(want)
    assert encode_documents(odd_docs.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_digests_of_all_documents(spark, sf001):
    exact = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for r in encoding_digests(spark, sf001).collect():
        ids = exact.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        decoded = exact.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
