import hashlib
import math
import random

import numpy as np
import pytest

from centrifuge.llm import vector_codes
from centrifuge.llm.jobs import compressed_embeddings


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """The codes by comparing every part with every entry, in whole numbers of any size."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]
    cuts = [cut(v) for _, v, _ in kept]
    books = [[c[p] for c in cuts[:entries]] for p in range(parts)]
    nearest = lambda p, x: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        found = [[nearest(p, c[p])[1] for p in range(parts)] for c in cuts]
        for p in range(parts):
            for i in range(len(books[p])):
                own = [c[p] for c, f in zip(cuts, found) if f[p] == i]
                if own:
                    new = tuple(sum(x) // len(own) for x in zip(*own))
                    books[p] = [*books[p][:i], new, *books[p][i + 1:]]
    last = [[nearest(p, c[p]) for p in range(parts)] for c in cuts]
    errors = [sum(d for d, _ in f) for f in last]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{n:02x}" for _, n in f), error, by_label[label], digest)
                  for (i, _, label), f, error in zip(kept, last, errors))


def test_search_equals_comparing_all_entries():
    rng = np.random.default_rng(3)
    entries = rng.integers(-6, 7, (40, 3))
    parts = np.concatenate([rng.integers(-9, 10, (3000, 3)), entries, np.zeros((5, 3), int)])
    found, near = vector_codes.Codebook.of(entries).nearest(parts)
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (found == distances.argmin(axis=1)).all() and (near == distances.min(axis=1)).all()


@pytest.mark.parametrize("common", [1 / 1000, 0.3, 2.0])
def test_job_equals_brute_force(spark, tmp_path, monkeypatch, common):
    """Copies, ties, odd vectors and null labels; labels' totals come by broadcast, by shuffle and by both."""
    monkeypatch.setattr(vector_codes, "COMMON_SHARE", common)
    rng = random.Random(2)
    rows = [(7 * i, [rng.choice((-1.5, -0.25, 0.001, 0.5, 1.0)) for _ in range(32)], rng.choice((1, 1, 1, 2, 3, None))) for i in range(150)]
    rows += [(2000 + i, rows[3][1], 1) for i in range(40)]
    rows += [(5000, None, 1), (5001, [1.0] * 31 + [None], 1), (5002, [1.0] * 31 + [math.nan], 2), (5003, [math.inf] * 32, 2), (5004, [], 2)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumnRenamed("x", "code")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    as_float = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert sorted(map(tuple, compressed_embeddings(spark, str(tmp_path)).collect())) == plain_codes(as_float)


def test_few_or_no_vectors_and_decoding(spark):
    schema = "id bigint, vector array<double>, label string, code string"
    rows = [(1, [0.5, 0.25, 1.0, -1.0], "a", "x"), (1, [0.5, 0.25, 1.0, -1.0], "a", "x"), (2, [2.0, 2.0, 2.0, 2.0], None, None), (3, [1.0], "b", "x")]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=2)
    found = vector_codes.decode_vectors(codes, books).orderBy("id").collect()
    assert [r.id for r in found] == [1, 1, 2] and [r.vector for r in found] == [rows[0][1], rows[0][1], rows[2][1]]
    assert {r.label_error for r in found} == {0}
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books == []
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=3)
