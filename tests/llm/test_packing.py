import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from centrifuge.llm import packing
from centrifuge.llm.jobs import packed_documents
from tests.llm.corpus import ODD_TEXTS, documents, prose


def token_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [library.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]


@pytest.mark.parametrize("seed", range(6))
def test_plan_packs_every_document_once(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    counts = rng.integers(0, 30, capacity + 1) * (rng.random(capacity + 1) < 0.5)
    counts[0] = 0
    packed = np.zeros_like(counts)
    for times, inside in packing.packing_plan(counts):
        assert times > 0 and sum(length * number for length, number in inside.items()) <= capacity
        for length, number in inside.items():
            packed[length] += times * number
    assert (packed == counts).all()


def test_two_documents_replace_the_smallest_where_they_fit_better():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.packing_plan(counts)[0] == (1, {6: 1, 2: 2})


def test_job_equals_plain_cutting_and_leaves_no_gap(spark, tmp_path):
    texts = [*ODD_TEXTS, "Hello <|endoftext|> World's 3 ½", *(prose(i, i * 17 % 600) for i in range(150)), *["same text"] * 90]
    docs = documents(spark, texts).selectExpr("*", "1 as length", "2 as sequence_id")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = packed_documents(spark, str(tmp_path)).collect()
    ids = token_ids(texts)
    expected = [(i, at // 2048, at, len(own[at:at + 2048]), zlib.crc32(np.array(own[at:at + 2048], "<u4").tobytes()))
                for i, own in enumerate(ids) for at in range(0, len(own), 2048)]
    assert sorted(tuple(r)[:5] for r in found) == expected
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= 1.02 * sum(map(len, ids)) / 2048 + 1


def test_sequences_hold_the_tokens_of_their_documents(spark):
    texts = [prose(i, 30) for i in range(20)] + [None, prose(3, 900)]
    docs = documents(spark, texts)
    found = packing.training_sequences(docs.union(docs), capacity=128).collect()
    assert sorted(x for r in found for x in r.tokens) == sorted(x for own in token_ids(texts) for x in own * 2)
    assert all(len(r.tokens) <= 128 for r in found)
    assert packing.packed_pieces(docs.limit(0)).count() == 0
