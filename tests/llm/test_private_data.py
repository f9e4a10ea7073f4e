import random
import re
import time

from pyspark.sql import functions as F

from centrifuge.llm import private_data
from tests.llm.corpus import ODD_TEXTS, documents

#: The plain patterns, without what keeps long runs from being scanned twice.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), list(PLAIN).index(kind), m.end(), kind) for kind, pattern in PLAIN.items()
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [(start, kind, end) for start, _, end, kind in sorted(found)]


def test_certain_spans_equal_plain_matching(spark):
    # All addresses and numbers here are made up for the test.
    rng = random.Random(3)
    parts = ["a@b.c", "x_@d-e.fr.", "a@b.c_d@e.f", "@", ".", "1.2.3.4", "999.1.1.1", "01.002.3.255", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "30569309025904", "+1 (017) 555-5036", "+49 30 123456", "+12", "é", "🙂", "\x01", " ", "-", "mail ", "12"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    texts += [*ODD_TEXTS, "9" * 50000, "a." * 20000, "x@" + "a." * 20000 + "b", "+1 " * 5000]
    rows = {r.doc_id: r.spans for r in private_data.personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in rows[i] if s.base] == plain_spans(text), text[:80]


def test_secrets_are_found_without_labels(spark):
    # Made-up keys in made-up sentences.
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [f'some words token = "{key()}" and more' for _ in range(40)] + ["plain words only"] * 40
    rows = {r.doc_id: r.spans for r in private_data.personal_data(documents(spark, texts)).collect()}
    assert all([s.kind for s in rows[i]] == ["secret"] for i in range(40)) and not any(rows[i] for i in range(40, 80))


def test_short_numbers_are_judged_too(spark):
    # The phone numbers are made up for the test.
    short = private_data.candidate_spans(documents(spark, ["call +298 201234 today"])).first().spans
    assert [(s.start, s.end, s.format, s.cue) for s in short if s.kind == list(PLAIN).index("phone")] == [(5, 16, 0, 1)]
    texts = [f"words +1 (377) 555-0{i} words" for i in range(200, 260)] + ["plain words only"] * 20
    rows = private_data.personal_data(documents(spark, texts)).collect()
    assert all([s.kind for s in r.spans] == ["phone"] * (r.doc_id < 60) for r in rows)


def test_access_key_ids_are_found(spark):
    # Made-up key ids of 20 characters.
    rng = random.Random(6)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOP234567") for _ in range(15)) + "7"
    texts = [f'some words key = "{key()}" and more' for _ in range(40)] + ["plain words only"] * 40
    rows = {r.doc_id: r.spans for r in private_data.personal_data(documents(spark, texts)).collect()}
    assert all("secret" in [s.kind for s in rows[i]] for i in range(40)) and not any(rows[i] for i in range(40, 80))


def test_empty_table(spark):
    assert private_data.personal_data(documents(spark, ["x"]).limit(0)).count() == 0


def test_texts_full_of_numbers_take_linear_time(spark):
    # Made-up numbers, some with a valid check digit.
    rng = random.Random(8)
    text = " x ".join(str(rng.randrange(10 ** rng.choice((3, 5, 16)))) for _ in range(200_000))
    started = time.monotonic()
    row = private_data.personal_data(documents(spark, [text, "1 x 2"])).where("doc_id = 0").first()
    assert time.monotonic() - started < 90
    assert [(s.start, s.kind, s.end) for s in row.spans if s.base] == plain_spans(text)


def test_spans_inside_longer_ones_go(spark):
    rng = random.Random(4)
    for _ in range(5):
        spans = sorted({(start, rng.randrange(5), start + rng.randint(1, 9)): rng.random() < 0.2
                        for start in (rng.randrange(40) for _ in range(30))}.items())
        spans = [(*span, base) for span, base in spans]
        inside = lambda s: any(c[0] <= s[0] and s[2] <= c[2] and c[2] - c[0] > s[2] - s[0] for c in spans)
        frame = spark.createDataFrame([(spans,)], "spans array<struct<start: bigint, kind: int, end: bigint, base: boolean>>")
        found = frame.select(private_data._outermost(F.col("spans")).alias("s")).first().s
        assert list(map(tuple, found)) == [s for s in spans if s[3] or not inside(s)]
