"""Small invented documents, with the odd rows every operator has to take."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, sources=("a",), schema=SCHEMA):
    """One row per text, with ids 0, 1, ... and sources in turn."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def prose(seed, words, vocabulary=400):
    """Invented words; the same seed gives the same text."""
    rng = random.Random(seed)
    names = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(vocabulary)]
    return " ".join(rng.choice(names) for _ in range(words))


ODD_TEXTS = [None, "", " \t\n ", "one", "one two", "a b c", "x" * 30000, "line\r\nline\r\n\r\nline", "é̀ ß 漢字 🙂 \u0085 end",
             "\n".join(["same line of words here"] * 40), prose(1, 6000), prose(1, 6000)]
