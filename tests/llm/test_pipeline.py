"""The chain from documents to tokens, over planted copies, repeated passages and junk."""

import corpus_pipeline
from tests.llm.corpus import documents, prose

PASSAGE = prose(90, 80)


def test_copies_go_and_clean_documents_stay(spark, tmp_path):
    base = [prose(100 + i, 30) for i in range(40)]
    near = base.copy()
    near[20] = near[20] + " changed"
    with_passage = ["\n".join([prose(200 + i, 120), PASSAGE, prose(300 + i, 120)]) for i in range(2)]
    clean = [prose(400 + i, 200) for i in range(20)]
    texts = ["\n".join(base), "\n".join(near), *with_passage, *clean, None, "", "too short", "word " * 300]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # With one source, every document is taken once or twice, so each that stayed is there.
    kept = {r.doc_id: len(r.tokens) for r in out}
    assert sorted(kept) == [0, *range(2, 24)] and all(kept.values())
    assert kept[3] < kept[2]


def test_stages_return_the_columns_they_were_given(spark, tmp_path):
    docs = documents(spark, [prose(i, 100) for i in range(5)]).selectExpr("*", "1 as size", "2 as fingerprint", "3 as removed_lines")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
