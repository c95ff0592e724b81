import hashlib
import re
from collections import defaultdict

from martwright.llm.fingerprints import document_fingerprints, edited_fingerprints, fingerprints, within_radius
from martwright.llm.mixing import document_mix, mix_sources


def water_level(sizes, weights=(5, 2, 1), most=3):
    """Targets by bisection of the common level."""
    named = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    low, high = 0.0, 10.0 * sum(sizes.values()) + 1
    for _ in range(200):
        level = (low + high) / 2
        held = sum(min(most * sizes[s], weights[i % len(weights)] * level) for i, s in enumerate(named))
        low, high = (level, high) if held < sum(sizes.values()) else (low, level)
    return {s: min(most * sizes[s], weights[i % len(weights)] * level) for i, s in enumerate(named)}


def check_mix(docs, mixed):
    sizes, longest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    words = [(r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs]
    for source, n in words:
        sizes[source] += n
        longest[source] = max(longest[source], n)
    assert sorted(r["size"] for r in mixed) == sorted(n for _, n in words)
    targets = water_level(sizes)
    by_target = {(sizes[s], round(t, 3)): s for s, t in targets.items()}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0)
        taken[(r.source_size, round(r.target, 3))] += r.taken
    assert set(taken) == set(by_target)
    for key, n in taken.items():
        assert abs(n - key[1]) <= longest[by_target[key]]


def test_mix_of_all_documents_meets_targets_and_repeats(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    first = document_mix(spark, sf001).collect()
    check_mix(docs, first)
    assert sorted(first) == sorted(document_mix(spark, sf001).collect())


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (None, "x", None), (3, None, "t"), (4, "", "t"), (5, "q " * 40, "u"), (6, " \x0b ", "v")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == 7 and sum(r.taken for r in mixed) > 0
    assert all(r.taken == 0 for r in mixed if r["size"] == 0)
    assert mix_sources(docs.limit(0)).count() == 0


def edited_by_hand(docs):
    docs = sorted(((i, t or "") for i, t in docs), reverse=True)
    for k, (i, text) in enumerate(docs):
        cut = len(text) // 3
        yield i, len(text), hashlib.sha256((text[:len(text) - cut] + docs[(k + 1) % len(docs)][1][:cut]).encode()).hexdigest()


def test_edited_fingerprints_of_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    got = document_fingerprints(spark, sf001).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == sorted(edited_by_hand(docs.collect()))
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    mean = lambda name: sum(r[name] for r in got) / len(got)
    assert mean("near_edited") > mean("near_next") + 0.3
    texts = dict(docs.collect())
    assert len({(texts[r.doc_id], r.fingerprint) for r in got}) == len(set(texts.values()))


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, "é🙂 a b"), (2, None), (None, "only"), (2, "x"), (2, "x"), (9, "")]
    docs = spark.createDataFrame([(*r, 7, "z") for r in rows], "doc_id long, text string, range int, fingerprint string")
    assert edited_fingerprints(docs).count() == 6
    assert edited_fingerprints(docs.limit(0)).count() == 0
    assert edited_fingerprints(docs.limit(1)).count() == 1


def test_radius_search_finds_all_pairs(spark):
    import random
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(40)]
    held = base + [b ^ sum(1 << k for k in draw.sample(range(64), n)) for b in base for n in (1, 3, 4)]
    signed = [x - (1 << 64) if x >> 63 else x for x in held]
    table = spark.createDataFrame([(x,) for x in [*signed, None]], "fingerprint long")
    got = {(r["query"], r.fingerprint) for r in within_radius(table, table).collect()}
    assert got == {(a, b) for a in signed for b in signed if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
