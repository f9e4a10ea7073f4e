"""Language identification for mixed-language text.

Words are scored per language from their character n-grams.  The script of a word's
letters narrows the languages it can belong to.  A Viterbi pass over the words, with a
penalty for switching, labels spans of a text; the language with most letters names it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

UNKNOWN = "und"
#: First code point of each range of letters, and its script ("" where ranges hold no letters, several scripts or rare ones).
SCRIPTS = [
    (0x0, ""), (0x41, "Latin"), (0x5B, ""), (0x61, "Latin"), (0x7B, ""), (0xC0, "Latin"), (0x2B0, ""), (0x370, "Greek"),
    (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"), (0x700, "Syriac"), (0x750, "Arabic"),
    (0x780, "Thaana"), (0x7C0, "Nko"), (0x800, ""), (0x8A0, "Arabic"), (0x900, "Devanagari"), (0x980, "Bengali"),
    (0xA00, "Gurmukhi"), (0xA80, "Gujarati"), (0xB00, "Oriya"), (0xB80, "Tamil"), (0xC00, "Telugu"), (0xC80, "Kannada"),
    (0xD00, "Malayalam"), (0xD80, "Sinhala"), (0xE00, "Thai"), (0xE80, "Lao"), (0xF00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Cherokee"), (0x1400, "Canadian"), (0x1680, ""),
    (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"), (0x4DC0, ""), (0x4E00, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""),
]
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])
#: Whether each code point is a letter, in whatever script.
_LETTER = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)
GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 16
#: Words whose scores a task holds at a time, unless one text has more.
WORDS_AT_ONCE = 400_000


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` are log-probabilities of hashed n-grams; ``scripts[language, script]`` says who uses what."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of the words, the word of each, and each word's script and number of letters."""
    text = " " + " ".join(words) + " "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    last = np.cumsum(lengths)
    buckets, owners = [], []
    value = np.zeros(len(codes), np.uint64)
    for size in range(1, max(GRAMS) + 1):
        value = value[:len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1:].astype(np.uint64)
        inside = np.flatnonzero(np.arange(len(word[:len(value)])) + size - 1 <= last[word[:len(value)]])
        mixed = (value[inside] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((mixed >> np.uint64(48)).astype(np.int64))
        owners.append(word[inside])
    script = _SCRIPT[np.searchsorted(_STARTS, codes, "right") - 1]
    begins = last - lengths + 1
    return (np.concatenate(buckets), np.concatenate(owners), np.maximum.reduceat(script, begins),
            np.add.reduceat(_LETTER[codes].astype(np.int64), begins))


def train(documents: DataFrame, most_documents: int = 1000) -> LanguageModel:
    """Learn from rows with a text and a ``lang``; at most ``most_documents`` of each language, chosen by a hash of the id.

    Up to 1000, Spark cuts each task's rows before it sorts a language in one place.  Eight tasks count the
    sample, whatever its size, so the driver adds up eight tables.  Rows that share a ``doc_id`` are all used.  Without any labelled text the model knows no language.
    """
    known = documents.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= most_documents)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if words := text.lower().split():
                    buckets, _, scripts, letters = _grams(words)
                    counts = totals.setdefault(lang, np.zeros(BUCKETS + len(_NAMES)))
                    counts[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                    counts[BUCKETS:] += np.bincount(scripts, letters, minlength=len(_NAMES))
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals)), pa.array([c.astype(np.float64).tobytes() for c in totals.values()], pa.binary())], ["lang", "counts"])

    sums: dict[str, np.ndarray] = {}
    for row in sample.repartition(8).mapInArrow(counted, "lang string, counts binary").collect():
        sums[row.lang] = sums.get(row.lang, 0) + np.frombuffer(row.counts)
    languages = sorted(sums)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, len(_NAMES)), bool))
    counts = np.stack([sums[lang] for lang in languages], axis=1)
    grams, letters = counts[:BUCKETS] + 0.5, counts[BUCKETS:].T
    weights = np.log(grams / grams.sum(axis=0))
    scripts = letters >= 0.01 * letters.sum(axis=1, keepdims=True)
    return LanguageModel(languages, (weights - weights.mean(axis=1, keepdims=True)).astype(np.float32), scripts)


def word_scores(model: LanguageModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Scores per word and language, and the number of letters of each word."""
    buckets, owner, scripts, letters = _grams(words)
    scores = np.stack([np.bincount(owner, model.weights[buckets, i], minlength=len(words)) for i in range(len(model.languages))], axis=1)
    allowed = model.scripts[:, scripts].T
    allowed |= (scripts == 0)[:, None] | ~allowed.any(axis=1)[:, None]
    return np.where(allowed, scores, scores - 1e4) * (letters > 0)[:, None], letters


def best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word when each switch between neighbours costs ``penalty``.

    ``scores`` has the words of all texts, one text after the other.  The texts advance
    together, word by word, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    begin, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    value = np.zeros((len(order), scores.shape[1]))
    came = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    running = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 1), "right")
    for step, count in enumerate(running):
        here, now = begin[:count] + step, value[:count]
        top = now.argmax(axis=1)
        switched = now[np.arange(count), top] - penalty
        stays = now >= switched[:, None]
        came[here] = np.where(stays, own, top[:, None])
        value[:count] = np.where(stays, now, switched[:, None]) + scores[here]
    path = np.empty(len(scores), np.int16)
    state = value.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        here = begin[:running[step]] + step
        path[here] = state[:running[step]]
        state[:running[step]] = came[here, path[here]]
    return path


def _labelled(model: LanguageModel, texts: list[str], penalty: float) -> list[tuple]:
    """For each text its language, the share of its letters in that language, and the spans of words."""
    words = [text.lower().split() for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = [word for text in words for word in text]
    place = {word: i for i, word in enumerate(dict.fromkeys(flat))}
    if not place or not model.languages:
        return [(UNKNOWN, 0.0, [])] * len(texts)
    scores, letters = word_scores(model, list(place))
    codes = np.fromiter(map(place.__getitem__, flat), np.int64, len(flat))
    path = best_paths(scores[codes], lengths, penalty)
    weight = np.maximum(letters[codes], 0.001)
    results = []
    for text, end, size in zip(texts, np.cumsum(lengths), lengths):
        if not any(map(str.isalpha, text)):
            results.append((UNKNOWN, 0.0, []))
            continue
        own = path[end - size:end]
        share = np.bincount(own, weight[end - size:end], minlength=len(model.languages))
        cuts = np.flatnonzero(np.diff(own)) + 1
        spans = [{"lang": model.languages[own[a]], "first_word": int(a), "n_words": int(b - a)}
                 for a, b in zip([0, *cuts], [*cuts, size])]
        results.append((model.languages[int(share.argmax())], float(share.max() / share.sum()), spans))
    return results


def identify(documents: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Per document ``doc_id, lang_pred, score`` and ``spans``, the runs of white-space separated words of one language.

    ``score`` is the share of letters in the predicted language.  A text that is null or has
    no letter is ``und`` with score 0 and no spans.  Rows are labelled one by one, and only
    ``text`` is looked at.
    """
    schema = "lang_pred string, score double, spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"
    kinds = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(text or "") for text in batch["text"].to_pylist()])
            groups = np.cumsum(sizes) // (6 * WORDS_AT_ONCE)
            cuts = np.flatnonzero(np.diff(groups)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
                part = batch.slice(a, b - a)
                langs, shares, spans = zip(*_labelled(model, [text or "" for text in part["text"].to_pylist()], penalty))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kinds)],
                    ["doc_id", "lang_pred", "score", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(labelled, f"doc_id {kind}, {schema}")
