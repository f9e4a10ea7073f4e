import numpy as np
import pytest

from centrifuge.llm import mixing
from tests.llm.corpus import ODD_TEXTS, documents, prose


def test_targets_share_what_full_sources_leave():
    assert mixing.source_targets([100, 100, 100]) == [200.0, 450 / 8 * 2 * 0 + 250 * 2 / 3, 250 / 3]
    assert mixing.source_targets([10, 1000]) == [20.0, 1495.0]
    assert mixing.source_targets([]) == [] and mixing.source_targets([0, 5]) == [0.0, 7.5]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1000])
def test_permutation(size):
    moved = mixing.permuted(np.arange(size), size, [1, 2, 3])
    assert sorted(moved) == list(range(size))


def test_slots_cover_every_block_evenly(spark):
    targets = spark.createDataFrame([(0, 1000, 1730.0, 10), (1, 64, 20.0, 10), (2, 0, 0.0, 10)],
                                    "source_no int, source_size bigint, target double, shards int")
    for range_shards in (3, 4096):
        slots = mixing.draw_slots(targets, 10, 1, range_shards).toPandas()
        assert slots.groupby("source_no")["words"].sum().to_dict() == {0: 1730, 1: 20}
        assert slots["shard"].between(0, 9).all() and slots["shard"].nunique() == 10
        times = slots[slots["source_no"] == 0].groupby("block_no").size()
        assert len(times) == 100 and set(times) == {1, 2} and times.sum() == 173


def test_sources_meet_their_targets(spark):
    texts = ODD_TEXTS + [prose(i, 40 + 37 * i) for i in range(60)]
    docs = documents(spark, texts, ("b", "a", None, "é"))
    rows = mixing.taken_words(docs, block=64).collect()
    sizes = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = {}
    for r in rows:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
        assert r.taken <= 2 * r["size"]
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(sizes.values()))
    again = mixing.taken_words(docs.repartition(5), block=64).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_mixed_texts_hold_the_taken_words(spark):
    docs = documents(spark, [prose(i, 50 + 90 * i) for i in range(12)] + [None, ""], ("a", "b", "c")).selectExpr(
        "*", "1 as size", "2 as start", "3 as shard")
    taken = {r.doc_id: r.taken for r in mixing.taken_words(docs, block=32).collect() if r.taken}
    mixed = mixing.mixed_documents(docs, block=32)
    texts = {r.doc_id: r.text for r in mixed.collect()}
    original = {r.doc_id: set(r.text.split()) for r in docs.where("text is not null").collect()}
    assert {i: len(t.split()) for i, t in texts.items()} == taken
    assert all(set(t.split()) <= original[i] for i, t in texts.items()) and mixed.columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0 and mixing.taken_words(docs.limit(0)).count() == 0
