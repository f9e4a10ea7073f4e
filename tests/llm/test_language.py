import itertools
import random

import numpy as np

from centrifuge.llm import language
from tests.llm.corpus import ODD_TEXTS, SCHEMA

LETTERS = {"aa": "aeioklmn", "bb": "uyszrtdg", "ru": "абвгдежзик"}


def text(lang, seed, words=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_held_out_texts_and_mixed_spans(spark):
    rows = [(i, text(lang, i), lang, "s", 0) for i, lang in enumerate(list(LETTERS) * 20)]
    model = language.train(spark.createDataFrame([*rows, (900, "x y", None, "s", 0), (901, None, "aa", "s", 0)], SCHEMA))
    mixed = text("aa", 77, 30) + " " + text("bb", 78, 50) + " " + text("ru", 79, 20)
    tests = [text(lang, 1000) for lang in LETTERS] + [mixed, "123 !!", "漢字", *ODD_TEXTS]
    found = language.identify(spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(tests)], SCHEMA), model)
    found = [r for r in sorted(found.collect(), key=lambda r: r.doc_id)]
    assert [r.lang_pred for r in found[:6]] == ["aa", "bb", "ru", "bb", "und", found[5].lang_pred] and found[5].lang_pred in LETTERS
    assert [(s.lang, s.first_word, s.n_words) for s in found[3].spans] == [("aa", 0, 30), ("bb", 30, 50), ("ru", 80, 20)]
    assert all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred == "und" for r in found[6:]] == [not any(map(str.isalpha, t or "")) for t in ODD_TEXTS]


def test_languages_of_every_script(spark):
    # Khmer and Georgian have a script of their own in the table; Yi and Vai letters are in none of its ranges.
    starts = {"aa": 0x61, "ka": 0x10D0, "km": 0x1780, "pa": 0xA15, "ii": 0xA000, "vai": 0xA500}

    def written(lang, seed):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(chr(starts[lang] + rng.randrange(16)) for _ in range(rng.randint(2, 7))) for _ in range(40))

    model = language.train(spark.createDataFrame([(i, written(lang, i), lang, "s", 0) for i, lang in enumerate(list(starts) * 5)], SCHEMA))
    asked = spark.createDataFrame([(i, written(lang, 99), None, "s", 0) for i, lang in enumerate(starts)], SCHEMA)
    found = sorted(language.identify(asked, model).collect(), key=lambda r: r.doc_id)
    assert [(r.lang_pred, r.score) for r in found] == [(lang, 1.0) for lang in starts]


def test_best_paths_equal_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 4])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    path, begin = language.best_paths(scores, lengths, 2.0), 0
    for size in lengths:
        own = scores[begin:begin + size]
        worth = lambda p: sum(own[i, s] for i, s in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(itertools.product(range(3), repeat=int(size)), key=worth)
        assert tuple(path[begin:begin + size]) == best
        begin += size


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, 0)], SCHEMA)
    assert language.identify(docs, language.train(docs)).first().lang_pred == "und"
    assert language.identify(docs.limit(0), language.train(docs.limit(0))).count() == 0
