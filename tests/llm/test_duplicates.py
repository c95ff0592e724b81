import hashlib
import random
import re
import time
from collections import defaultdict
from itertools import combinations
from pathlib import Path

from martwright.llm.ngram_join import DESCRIBED, _all_pairs, _describe, _sign, _unsettled, document_groups, similar_groups
from martwright.llm.repeats import document_repeats, remove_repeats
from martwright.session import shared_dir


def groups_by_hand(docs):
    """Links by counting common shingles through an inverted index."""
    sets = []
    for _, text in docs:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    held, common, root = defaultdict(list), defaultdict(int), list(range(len(docs)))
    for i, s in enumerate(sets):
        for x in s:
            held[x].append(i)
    for members in held.values():
        for pair in combinations(members, 2):
            common[pair] += 1

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for (a, b), n in common.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            root[top(a)] = top(b)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[top(i)] = min(least.get(top(i), doc), doc)
    return sorted((doc, len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(docs))


def repeats_by_hand(docs, width=100):
    seen, found = set(), []
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(data[i:i + width])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found.append((doc, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return sorted(found)


def shuffle_files(spark):
    """Name and bytes of each shuffle file on this machine's disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = (files.apply(i) for i in range(files.size()))
    return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_")}


def assert_steps_free_their_shuffles(spark, folder, work):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    most = sum(len((r.text or "").encode()) for r in docs.select("text").collect()) // 10
    before = shuffle_files(spark)

    def left():
        return sum(size for name, size in shuffle_files(spark).items() if name not in before)

    work(docs)
    # Spark removes the files in the background.
    for _ in range(50):
        if left() < most:
            break
        time.sleep(0.1)
    assert left() < most


def test_groups_of_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, document_groups(spark, sf001).collect())) == groups_by_hand(docs)


def test_groups_of_odd_rows(spark):
    rows = [(5, "a b"), (4, "A  b"), (3, None), (2, ""), (1, " "), (7, "a b"), (7, "a b"), (9, "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, similar_groups(docs).collect())) == groups_by_hand(rows)
    assert similar_groups(docs.limit(0)).count() == 0


def test_copies_that_only_resemble_their_original(spark):
    # Made-up words for the test.
    page = [f"w{i}" for i in range(404)]
    added = [(i, " ".join(page + [f"p{i}x{k}" for k in range(80)])) for i in range(1, 2001)]
    draw, edited = random.Random(6), []
    text = [f"v{i}" for i in range(404)]
    for i in range(3001, 4001):
        at = draw.randrange(360)
        edited.append((i, " ".join(text[:at] + [f"e{i}x{k}" for k in range(34)] + text[at + 34:])))
    rows = [*added, (5000, " ".join(page)), *edited, (5001, " ".join(text))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(d, 1 if d <= 2000 or d == 5000 else 3001) for d, _ in rows}


def test_unlike_pages_of_one_template_make_no_pairs(spark):
    # Made-up words for the test: 300 pages share 404 words and add 80 of their own, two of them nearly the same.
    page = [f"w{i}" for i in range(404)]
    rows = [(i, " ".join(page + [f"p{i}x{k}" for k in range(80)])) for i in range(300)]
    rows.append((300, rows[0][1] + " end"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = docs.mapInArrow(_describe, DESCRIBED).withColumnRenamed("n_shingles", "size")
    marks = docs.mapInArrow(_sign, "signature long, node long")
    left = _unsettled(marks, spark.createDataFrame([], "node long, component long"))
    assert left.groupBy("signature").count().agg({"count": "max"}).first()[0] > 200
    node = {r.doc_id: r.node for r in sizes.select("doc_id", "node").collect()}
    assert [{r.a, r.b} for r in _all_pairs(left, sizes.select("node", "size", "parities")).collect()] == [{node[0], node[300]}]


def test_repeats_of_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, document_repeats(spark, sf001).collect())) == repeats_by_hand(docs)


def test_repeats_of_odd_rows(spark):
    draw = random.Random(4)
    letters = "".join(draw.choice("abcdé ") for _ in range(900))
    rows = [(1, letters), (2, letters[100:350] + "x" + letters[351:480]), (3, None), (4, ""), (5, "z" * 350), (6, letters[:99]),
            (7, letters[5:104] + letters[600:701]), (8, "ab" * 200 + letters), (9, letters), (9, letters)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(docs).collect()]
    assert sorted(got) == repeats_by_hand(rows)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeats_leave_no_shuffle_files(spark, sf001):
    assert_steps_free_their_shuffles(spark, sf001, remove_repeats)


def test_groups_leave_no_shuffle_files(spark, sf001):
    assert_steps_free_their_shuffles(spark, sf001, similar_groups)


def test_groups_keep_no_whole_sets(spark, sf001):
    docs = f"{sf001}/documents.parquet"
    shared = Path(shared_dir(spark).removeprefix("file:"))
    before = set(shared.rglob("*"))
    similar_groups(spark.read.parquet(docs))
    left = sum(p.stat().st_size for p in set(shared.rglob("*.parquet")) - before if p.is_file())
    assert left < Path(docs).stat().st_size / 2
