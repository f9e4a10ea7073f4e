import numpy as np

from centrifuge.llm import neighbours


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 24))
    data = centres[rng.integers(0, 8, 6000)] + 0.7 * rng.normal(size=(6000, 24))
    data[100:400] = data[100]
    frame = spark.createDataFrame([(i, v.tolist(), i % 50 == 0) for i, v in enumerate(data)], "id bigint, vector array<double>, asks boolean")
    found = {}
    for r in neighbours.nearest_neighbours(frame, 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 6000, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        best = np.lexsort([np.arange(6000), -np.round(cosine, 12)])[:5]
        own = sorted(found[query])
        assert [n for n, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[i] - score) < 1e-12 for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(best.tolist()))
        if 100 <= query < 400:
            assert [i for _, i, _ in own] == best.tolist()
    assert hits / 600 >= 0.95


def test_recall_beside_many_nearly_equal_vectors():
    rng = np.random.default_rng(4)
    data = rng.normal(size=(5000, 32))
    copies = rng.random(5000) < 1 / 3
    copies[0] = True
    data[copies] = data[0] + 0.001 * rng.normal(size=(copies.sum(), 32))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    asked = np.arange(0, 5000, 10)
    found, _ = neighbours.build_graph(data).search(data[asked], 96)
    best = np.argsort(-(data[asked] @ data.T), axis=1)[:, :6]
    recall = np.array([len(set(own[:6]) & set(true)) / 6 for own, true in zip(found, best)])
    assert recall[copies[asked]].mean() >= 0.95 and recall[~copies[asked]].mean() >= 0.95


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], True), (2, [2.0, 0.0], True), (3, [0.0, 0.0], True), (4, None, True), (5, [1.0, None], True),
            (6, [float("nan"), 1.0], True), (7, [0.0, 1.0], None), (8, [], True), (9, [1.0, 0.0, 0.0], True), (None, [1.0, 1.0], True), (1, [1.0, 0.0], True)]
    frame = spark.createDataFrame(rows, "id bigint, vector array<double>, asks boolean")
    found = [(r.query_id, r["rank"], r.id, r.score) for r in neighbours.nearest_neighbours(frame).collect()]
    assert sorted(found) == [(1, 1, 2, 1.0), (1, 2, 7, 0.0), (2, 1, 1, 1.0), (2, 2, 7, 0.0)]
    assert neighbours.nearest_neighbours(frame.limit(0)).count() == 0
