import base64
import hashlib

from centrifuge.llm import web_archive

PAGES = [(3, "http://a/", "<p>one</p>"), (1, "http://b/", "<p>two</p>"), (2, None, "<p>one</p>"), (4, "http://c/\r\nX: y", None),
         (5, "http://d/", ""), (6, "http://e/", "é\r\n\r\nWARC-Type: x\n" * 3000), (7, "http://f/", "<p>one</p>")]


def archive(spark, tmp_path, rows=PAGES, **options):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as content", "2 as payload")
    return web_archive.write_archive(pages, f"{tmp_path}/archive", **options)


def test_round_trip(spark, tmp_path):
    stored = archive(spark, tmp_path)
    assert stored.payloads(spark).count() == 4 and stored.records(spark).count() == 7
    records = {r.page_id: r for r in web_archive.read_records(spark, stored).collect()}
    first = {}
    for number, _, html in sorted(PAGES, key=lambda p: p[0]):
        payload, header = (html or "").encode(), records[number].header.decode()
        assert bytes(records[number].payload) == payload
        assert f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}\r\n" in header
        original = first.setdefault(payload, number)
        assert ("WARC-Type: revisit" in header) == (original != number)
        assert original == number or f"WARC-Refers-To: <urn:page:{original}>\r\n" in header
        assert header.endswith("\r\n\r\n") and "\r\nX: y" not in header


def test_small_payloads_can_stay_responses(spark, tmp_path):
    records = archive(spark, tmp_path, min_revisit_bytes=11).records(spark)
    assert records.where("decode(header, 'UTF-8') like '%revisit%'").count() == 0


def test_exported_files_hold_whole_records(spark, tmp_path):
    web_archive.export_warc(spark, archive(spark, tmp_path, PAGES[:3]), f"{tmp_path}/warc")
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "warc").glob("part-*")))
    kinds = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        size = int(header.rpartition(b"Content-Length: ")[2])
        kinds.append(b"response" in header)
        assert rest[size:size + 4] == b"\r\n\r\n"
        data = rest[size + 4:]
    assert sorted(kinds) == [False, True, True]


def test_empty_table(spark, tmp_path):
    assert web_archive.read_records(spark, archive(spark, tmp_path, [])).count() == 0
