import random
import re
from collections import Counter

import pytest

from centrifuge.llm import spelling
from tests.llm.corpus import documents


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, shortest=5, least=3):
    """The groups by comparing all pairs of words."""
    lower = lambda word: re.sub("[A-Z]", lambda m: m[0].lower(), word)
    counts = Counter(lower(word) for text in texts for word in re.findall(spelling.LETTERS, text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}
    rows = []
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, words[word], len(near[word]), words.get(form[word])))
    return sorted(rows)


def made_up_texts(seed):
    """Words of few letters, so that many are near each other, with accents, upper case and very long ones."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abeèÿÉ") for _ in range(rng.randint(3, 8))) for _ in range(60)]
    text = []
    for _ in range(6000):
        word = list(rng.choice(stems[:rng.choice((5, 20, 60))]))
        if rng.random() < 0.4:
            word[rng.randrange(len(word))] = rng.choice(("", "a", "B", "è", "ab"))
        text.append("".join(word))
    long = "ab" * 3000
    return [" ".join(text[i::40]) for i in range(40)] + [None, "", "1 2 3", f"{long} {long}, {long}", f"{long}c {long}c;{long}c-{long[1:]} " + f"{long[1:]} " * 2]


@pytest.mark.parametrize("tile", [4096, 3])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, tile):
    """With tiles of three words nearly every block is crowded and gets split."""
    monkeypatch.setattr(spelling, "TILE", tile)
    texts = made_up_texts(tile)
    docs = documents(spark, texts).selectExpr("*", "'x' as word", "1 as n")
    expected = plain_variants(texts)
    assert len(expected) > 150 and sum(row[1] is not None for row in expected) > 50
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == expected


def test_forms_are_followed_to_the_end(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbbc"]
    text = " ".join(word for i, word in enumerate(chain) for _ in range(3 * 2 ** i))
    found = {r.word: r.root for r in spelling.spelling_variants(documents(spark, [text])).collect()}
    assert found == {word: "bbbbbc" for word in chain}


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [None, "", "a b c 123"])).count() == 0
    assert spelling.spelling_variants(documents(spark, ["a"]).limit(0)).count() == 0
