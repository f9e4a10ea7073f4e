import random

from centrifuge.llm import repeated_lines
from tests.llm.corpus import ODD_TEXTS, documents, prose


def plain_deletions(texts, min_words):
    """Lines of every run with enough words that stands earlier, by comparing all pairs of places."""
    lines = [t.split("\n") if t is not None else [] for t in texts]
    places = [(d, i) for d, doc in enumerate(lines) for i in range(len(doc))]
    gone = set()
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            size = 0
            while i + size < len(lines[d]) and j + size < len(lines[e]) and lines[d][i + size] == lines[e][j + size]:
                size += 1
            if sum(len(x.split()) for x in lines[d][i:i + size]) >= min_words:
                gone.update((d, i + k) for k in range(size))
    return gone


def test_deletions_equal_brute_force(spark):
    rng = random.Random(4)
    pool = [prose(i, rng.choice([1, 2, 5, 9])) for i in range(6)]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 25))) for _ in range(25)] + [None, "", pool[0]]
    found = repeated_lines.repeated_lines(documents(spark, texts), min_words=12).collect()
    assert {(r.doc_id, r.line_no) for r in found} == plain_deletions(texts, 12)
    assert len(found) == len({(r.doc_id, r.line_no) for r in found})


def test_later_copies_go_and_clean_texts_stay(spark):
    passage = "\n".join([prose(1, 20), prose(2, 25), prose(3, 10)])
    texts = ["Own start.\n" + passage + "\nOwn end.", "Other\n\n" + passage + "\nmore", "short\nline", "short\nline", passage, *ODD_TEXTS]
    docs = documents(spark, texts).selectExpr("*", "1 as version", "'x' as line_no")
    rows = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(docs.union(docs.limit(2))).collect()}
    assert rows[0].text == texts[0] and rows[1].text == "Other\n\nmore" and rows[1].n_chars == 11
    assert [rows[i].text for i in (2, 3, 4)] == ["short\nline", "short\nline", ""] and rows[4].removed_lines == 3
    assert rows[5].text is None and rows[5 + len(ODD_TEXTS) - 1].text == ""
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0
