import numpy as np

from martwright.llm.neighbours import embedding_neighbours, nearest


def brute_force(rows, asked, count=5):
    ids = np.array([i for i, _ in rows])
    v = np.array([e for _, e in rows], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    for q in asked:
        score = v @ v[ids == q][0]
        score[ids == q] = -9
        best = np.lexsort((ids, -score))[:count]
        yield q, [(int(ids[b]), float(score[b])) for b in best if score[b] > -9]


def test_recall_and_scores_over_all_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = {}
    for r in sorted(embedding_neighbours(spark, folder).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for q, want in brute_force(rows, [r.vec_id for r in rows if r.vec_id % 50 == 0]):
        true = dict(want)
        hits += len(true.keys() & {i for i, _ in got[q]})
        total += len(want)
        assert len(got[q]) == 5 and all(abs(true[i] - s) < 1e-9 for i, s in got[q] if i in true)
    assert hits / total >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [-1.0, 0.0]), (9, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cell string")
    got = nearest(table, table.where("vec_id IN (0, 3, 4)")).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(got)] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, -1.0)]
    assert nearest(table.limit(0), table).count() == 0
