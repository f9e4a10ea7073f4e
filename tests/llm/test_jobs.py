"""Every job over the tables of a folder, compared with a plain computation of its columns."""

import base64
import hashlib
import re
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from centrifuge.llm import jobs, mixing, tokens
from tests.llm.corpus import ODD_TEXTS, documents, prose
from tests.llm.test_private_data import PLAIN, plain_spans
from tests.llm.test_quality import plain_measures
from tests.llm.test_simhash import components, plain_fingerprint

COPY = prose(50, 300)
#: The address and the number are made up for the test.
TEXTS = [t for t in ODD_TEXTS if len((t or "").split()) < 2000] + [
    COPY, COPY, COPY + " end", "write to a@b.example or +1 (017) 555-5036", "4111 1111 1111 1111 at 10.0.0.255"] + [
    prose(i, 30 + 20 * i) for i in range(30)]
SOURCES = ("b", "a", None, "é")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, TEXTS, SOURCES).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) == len(TEXTS)
    return found


def test_source_mix(spark, folder):
    rows = by_id(jobs.source_mix(spark, folder))
    sizes = [len(re.findall(mixing.WORD, t or "")) for t in TEXTS]
    of = lambda name: [i for i in range(len(TEXTS)) if SOURCES[i % 4] == name]
    totals = [sum(sizes[i] for i in of(name)) for name in ("a", "b", "é", None)]
    for name, total, target in zip(("a", "b", "é", None), totals, mixing.source_targets(totals)):
        assert {(rows[i].source_size, rows[i].target) for i in of(name)} == {(total, target)}
        assert abs(sum(rows[i].taken for i in of(name)) - target) <= 1
    assert all(rows[i]["size"] == n and 0 <= rows[i].taken <= 2 * n for i, n in enumerate(sizes))


def test_near_duplicate_groups(spark, folder):
    rows = by_id(jobs.near_duplicate_groups(spark, folder))
    prints = [plain_fingerprint(t) for t in TEXTS]
    links = [(i, j) for i in range(len(TEXTS)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    groups = components(links, range(len(TEXTS)))
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{p:016x}", groups[i]) for i, p in enumerate(prints)}


def test_quality_verdicts(spark, folder):
    for i, row in by_id(jobs.quality_verdicts(spark, folder)).items():
        measures = plain_measures(TEXTS[i])
        rejected = measures[0] < 50 or 100 * measures[4] > 50 * measures[0]
        assert tuple(row)[1:7] == (*measures, rejected) and not (rejected and row.kept)
        assert row.kept or rejected or TEXTS[i] not in (COPY, *map(lambda n: prose(n, 30 + 20 * n), range(30)))


def test_personal_data_spans(spark, folder):
    for i, row in by_id(jobs.personal_data_spans(spark, folder)).items():
        spans = plain_spans(TEXTS[i])
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(k == kind for _, k, _ in spans) for kind in PLAIN]
        written = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row.spans.split(","))


def test_token_digests(spark, folder):
    library = Tokenizer.from_file(tokens.default_tokenizer())
    library.no_truncation()
    library.no_padding()
    for i, row in by_id(jobs.token_digests(spark, folder)).items():
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_predicted_languages(spark, tmp_path):
    words = {"en": "the house and river with water they have", "de": "das haus und der fluss mit wasser sie haben"}
    texts = [(i, " ".join(np.random.default_rng(i).choice(words[lang].split(), 30)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    texts += [(200, None, "en"), (201, "12 -- 3", "de"), (202, "", None), (203, texts[0][1], None)]
    spark.createDataFrame(texts, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.predicted_languages(spark, str(tmp_path)).collect()}
    assert len(rows) == 204 and all(0 <= r.score <= 1 for r in rows.values())
    assert all(rows[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in rows)
    assert all(rows[i].lang_pred == lang for i, _, lang in texts[:200])
    assert [rows[i].lang_pred for i in (200, 201, 202, 203)] == ["und", "und", "und", "en"]


def test_archived_pages(spark, tmp_path):
    pages = [(5, "http://a/", "<p>one</p>"), (-2, "http://b/", "<p>one</p>"), (3, None, None), (4, "http://c/", ""), (9, "x WARC-Type: y", "é")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert found == {-2: (10, digest("<p>one</p>"), "response", None), 5: (10, digest("<p>one</p>"), "revisit", -2),
                     3: (0, digest(""), "response", None), 4: (0, digest(""), "revisit", 3), 9: (2, digest("é"), "response", None)}


def test_page_texts(spark, tmp_path):
    article = "Rivers carry water &amp; sand  from the hills\nto the sea, and towns grew on their banks. " * 4
    pages = [(1, "http://a/", f"<html><body><nav><a href='/'>Home</a></nav><p>{article}</p><script>x()</script></body></html>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    text = " ".join(article.replace("&amp;", "&").split())
    assert sorted(map(tuple, jobs.page_texts(spark, str(tmp_path)).collect())) == [(1, "http://a/", text, len(text)), (2, None, "", 0)]


def test_nearest_embeddings(spark, tmp_path):
    data = np.random.default_rng(6).normal(size=(400, 8)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(450, None, "x"), (500, [0.0] * 8, "x")]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in jobs.nearest_embeddings(spark, str(tmp_path)).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    assert len(found) == 40
    for query in range(0, 400, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        for rank, best in enumerate(np.argsort(-cosine)[:5], 1):
            assert found[query, rank] == (best, pytest.approx(cosine[best], abs=1e-12))
