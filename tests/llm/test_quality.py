import re

import pytest

from centrifuge.llm import quality
from tests.llm.corpus import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    texts = [t for t in ODD_TEXTS if len(t or "") < 40000 and len((t or "").split()) < 2000] + [
        "a b c a b c", "a b c d a b c", "a a a a", "to be or not to be or not", "# x | y\n# x | y"]
    ledger = quality.quality_ledger(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in ledger] == [plain_measures(t) for t in texts]


def test_policies_and_ablation(spark):
    clean = prose(3, 300)
    texts = [clean, "short text", "word " * 200, " ".join(w + "###" for w in clean.split()), clean.upper(), None]
    docs = documents(spark, texts)
    assert [r.doc_id for r in quality.keep_accepted(docs).collect()] == [0]
    assert quality.keep_accepted(docs).columns == docs.columns
    ledger = quality.quality_ledger(docs)
    report = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(ledger).collect()}
    assert report["too_short"] == (2, 2) and report["symbols"] == (1, 1) and report["capitals"] == (1, 1)
    assert report["repeated_windows"][0] == 1


@pytest.mark.parametrize("policy", quality.POLICIES)
def test_empty_table_and_clashing_columns(spark, policy):
    docs = documents(spark, [prose(5, 100)]).selectExpr("*", "1 as measures", "2 as failed", "3 as n_words")
    assert quality.keep_accepted(docs, policy).columns == docs.columns
    assert quality.keep_accepted(docs.limit(0), policy).count() == 0
    assert quality.quality_ledger(docs).count() == 1
