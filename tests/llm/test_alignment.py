"""Tokens of two vocabularies are aligned as a plain loop over every text aligns them."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martwright.llm.alignment import align_texts, bitmaps, document_alignment, link_scores, pair_counts
from martwright.llm.byte_pairs import byte_letters

# Made up for the test: odd spacing, special strings, mixed scripts, long runs and repeated texts.
ODD = ["", None, " ", "a", "  two  spaces \n\n\t end  ", "x<|endoftext|> y <s> </s><unk><0x41>", "Straße İstanbul ﬁ é 日本語 🙂🙂",
       "a▁b", "a" * 3000, "\u0000nul", "the the the the the the of the", "the the the the the the of the", "ends in a space "]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and digest of each text."""
    first, second = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    letters = byte_letters()

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]]
        groups, links = [], []
        if text and all(b"".join(s) == (" " + text).encode() for s in spelled):
            ends = [{int(e): i for i, e in enumerate(np.cumsum([len(t) for t in s]))} for s in spelled]
            links = [(a[i], b[ends[1][e]]) for e, i in ends[0].items() if e in ends[1]]
            start = [0, 0]
            for e in sorted(ends[0].keys() & ends[1].keys()):
                stop = [ends[0][e] + 1, ends[1][e] + 1]
                groups.append("|".join(",".join(map(str, ids[s:t])) for ids, s, t in zip((a, b), start, stop)))
                start = stop
        else:
            a, b = [], []
        counts.update(links)
        found.append((len(a), len(b), ";".join(groups), links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             groups and hashlib.sha256(groups.encode()).hexdigest()) for a, b, groups, links in found], counts


def test_odd_texts(spark, tmp_path):
    docs = spark.createDataFrame([(i if i % 5 else None, t, "x", 1) for i, t in enumerate(ODD)], "doc_id long, text string, row string, a int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_alignment(spark, str(tmp_path))
    assert sorted(tuple(r)[1:] for r in got.collect()) == sorted(by_hand(ODD)[0])
    spark.createDataFrame([], docs.schema).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert document_alignment(spark, f"{tmp_path}/empty").count() == 0


def test_all_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    ids = sorted(texts, key=lambda i: len(texts[i] or ""))
    got = {r[0]: tuple(r)[1:] for r in document_alignment(spark, sf001).collect()}
    assert got == dict(zip(ids, by_hand([texts[i] for i in ids])[0]))


def test_counts_of_pairs(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD * 7)], "doc_id long, text string")
    align_texts(docs, *files()).write.parquet(f"{tmp_path}/postings")
    stored = spark.read.parquet(f"{tmp_path}/postings")
    assert {(r.a, r.b): r["count"] for r in pair_counts(stored).collect()} == by_hand(ODD * 7)[1]
    held = stored.where("groups <> ''").select(F.explode(F.split("groups", ";")).alias("g"), "row").select(
        "row", F.regexp_extract("g", r"(\d+)\|", 1).cast("int").alias("a"), F.regexp_extract("g", r"(\d+)$", 1).cast("int").alias("b"))
    wanted = {(r.a, r.b): r.n for r in held.groupBy("a", "b").agg(F.countDistinct("row").alias("n")).collect()}
    assert {(r.a, r.b): r.n_docs for r in pair_counts(stored).collect()} == wanted
    assert link_scores(stored).count() == stored.where("n_links > 0").count()


@pytest.mark.parametrize("start", [0, 61, (5 << 36) + 7])
def test_bitmaps_give_links_back(start):
    draw = np.random.default_rng(start % 97)
    rows, a, b = start + np.sort(draw.integers(0, 200, 3000)), draw.integers(0, 4, 3000), draw.integers(0, 3, 3000)
    found = Counter()
    for row, x, y, plane, bits in zip(*bitmaps(rows, a, b, 5)):
        for i in range(64):
            if int(bits) >> i & 1:
                found[row + i, x, y] += 1 << max(plane - 1, 0)
    assert found == Counter(zip(rows, a, b))
