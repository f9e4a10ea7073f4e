"""Grouping spelling variants: words that differ by one inserted, deleted or replaced character.

One such edit changes how often each letter occurs by at most two in squared distance.  Words
are dealt to blocks by length and by how many of their letters fall into each of a few classes.
An edit leads to the same block or to one of a few known others, so only such blocks meet.
Matrix products of letter counts then give all squared distances between two blocks, and the
few pairs that are close enough are compared character by character.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from centrifuge.llm.frames import settled

#: A word is a run of these letters: a to z and the accented letters of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Classes of letters, each with the odd number that stands for one letter of it in a block's name.
CLASSES = np.random.default_rng(5).integers(1 << 20, 1 << 62, 6) | 1
#: Columns that count letters; letters that share one are told apart when characters are compared.
COLUMNS = 64
#: Words of one block that a task holds, and distances that it looks at at a time.
TILE = 4096
CELLS = 1 << 18


def word_counts(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n``: the words of all texts with A to Z in lower case, where long and frequent enough.  Null texts have none."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


@dataclass
class _Words:
    """Words of one length: their characters, and their letter counts in a form whose product gives squared distances."""

    rows: pa.RecordBatch
    letters: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the length of each word."""
    names = words.to_pylist()
    return (np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).astype(np.int64),
            np.fromiter(map(len, names), np.int64, len(names)))


def _words(rows: pa.RecordBatch) -> _Words:
    """Measure words that all have the same length."""
    codes, lengths = _codes(rows["word"])
    letters = codes.reshape(len(lengths), -1)
    place = np.arange(len(lengths))[:, None] * COLUMNS + letters % COLUMNS
    exact = np.float32 if letters.shape[1] < 4096 else np.float64
    counts = np.bincount(place.ravel(), minlength=len(lengths) * COLUMNS).reshape(-1, COLUMNS).astype(exact)
    square, one = (counts ** 2).sum(axis=1, keepdims=True), np.ones((len(counts), 1), exact)
    return _Words(rows, letters, np.hstack([-2 * counts, square, one]), np.hstack([counts, one, square]))


def _one_edit(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Whether the words in each row differ by exactly one edit; ``short`` has as many characters or one less."""
    if long.shape[1] == short.shape[1]:
        return (long != short).sum(axis=1) == 1
    begin = np.logical_and.accumulate(long[:, :-1] == short, axis=1).sum(axis=1)
    end = np.logical_and.accumulate((long[:, 1:] == short)[:, ::-1], axis=1).sum(axis=1)
    return begin + end >= short.shape[1]


def _near_pairs(own: _Words, other: _Words, within: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of a word of ``own`` and one of ``other`` that are one edit apart; ``within`` one block, each pair once."""
    length, step = own.letters.shape[1], max(1, CELLS // len(own.left))
    for start in range(0, len(other.right), step):
        close = own.left @ other.right[start:start + step].T <= 2
        i, j = np.nonzero(np.triu(close, 1 - start) if within else close)
        for at in range(0, len(i), max(1, 16 * CELLS // length)):
            a, b = i[at:at + 16 * CELLS // length + 1], j[at:at + 16 * CELLS // length + 1] + start
            near = _one_edit(own.letters[a], other.letters[b])
            if near.any():
                first, second = own.rows.take(pa.array(a[near])), other.rows.take(pa.array(b[near]))
                yield pa.RecordBatch.from_arrays([*(first[c] for c in ("word", "n")), *(second[c] for c in ("word", "n"))],
                                                 ["word", "n", "other", "other_n"])


def _block_rows(words: DataFrame, visits: bool) -> DataFrame:
    """Every word with its own block and, for ``visits``, with each block where words one edit away may live.

    A block's name is the sum of its letters' class numbers.  A word visits the blocks of longer
    words, and those of equally long words in which one letter is of a later class, so that two
    blocks meet once.
    """
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, lengths = _codes(batch["word"])
            owner = np.repeat(np.arange(len(lengths)), lengths)
            classes = np.bincount(owner * len(CLASSES) + codes % len(CLASSES), minlength=len(lengths) * len(CLASSES)).reshape(-1, len(CLASSES))
            name, everyone = classes @ CLASSES, np.arange(len(lengths))
            targets = [(everyone, lengths, name, False)]
            for i, number in enumerate(CLASSES if visits else ()):
                targets.append((everyone, lengths + 1, name + number, True))
                has = np.flatnonzero(classes[:, i])
                targets.extend((has, lengths[has], name[has] - number + later, True) for later in CLASSES[i + 1:])
            for who, length, block, visiting in targets:
                rows = batch.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(block), pa.array(np.full(len(who), visiting)), *rows.columns],
                                                 ["length", "block", "visiting", *rows.schema.names])

    return words.select("word", "n").mapInArrow(dealt, "length bigint, block bigint, visiting boolean, word string, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word, n, other, other_n`` of distinct words one edit apart, each pair once.

    ``words`` has distinct words and their counts ``n``.  A crowded block is split into tiles; words of
    one tile, and visitors, go to the others.  There are fewer crowded blocks than words by the size
    of a tile, so their list is small enough to send to all tasks.
    """
    blocks = _block_rows(words, visits=False).groupBy(F.col("length").alias("l"), F.col("block").alias("b")).count()
    crowded = F.broadcast(blocks.where(F.col("count") > TILE).select("l", "b", F.ceil(F.col("count") / TILE).alias("tiles")))
    rows = _block_rows(words, visits=True).join(crowded, (F.col("length") == F.col("l")) & (F.col("block") == F.col("b")), "left")
    last, own = F.coalesce("tiles", F.lit(1)) - 1, F.pmod(F.xxhash64("word"), F.coalesce("tiles", F.lit(1)))
    first = F.when(F.col("visiting"), 0).otherwise(own)
    rows = rows.select("length", "block", F.explode(F.sequence(first, last)).alias("tile"), (F.col("visiting")).alias("guest"), own.alias("own"), "word", "n")
    rows = rows.select("length", "block", "tile", (F.col("guest") | (F.col("tile") != F.col("own"))).alias("visiting"), "word", "n")
    # Each row leads to thousands of comparisons, so the number of tasks is set and not left to the size of the rows.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("letters", F.length("word")).repartition(tasks, "length", "block", "tile").sortWithinPartitions(
        "length", "block", "tile", "visiting", "letters")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, home = None, []
        for batch in batches:
            keys = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("length", "block", "tile", "visiting", "letters")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for first, last in zip(cuts, cuts[1:]):
                if here != tuple(keys[:3, first]):
                    here, home = tuple(keys[:3, first]), []
                visiting = keys[3, first]
                if visiting and not home:
                    continue
                words = _words(batch.slice(first, last - first).select(["word", "n"]))
                for own in home:
                    yield from _near_pairs(own, words, within=False)
                if not visiting:
                    yield from _near_pairs(words, words, within=True)
                    home.append(words)

    return rows.mapInArrow(compared, "word string, n bigint, other string, other_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the end: ``word, root``.  Each pass doubles the steps taken.

    A form occurs at least twice as often as its word, so no chain has more than 63 steps.
    """
    roots = settled(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("end"))
        roots = settled(roots.join(further, F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")))
        if not roots.where("moved").head(1):
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Every frequent word of the ``text`` of all documents with the word it is probably a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  ``n`` counts the word and ``n_near`` the words one edit
    away.  ``form`` is the most frequent of these, ties going to the first in code-point order, if it
    occurs at least twice as often as the word; otherwise it is null.  ``root`` is where following forms
    ends.  Null and empty texts have no words, repeated rows count each time, and other columns
    are ignored.
    """
    words = settled(word_counts(documents, shortest, least))
    both = near_words(words).select(F.explode(F.array(
        F.struct(F.col("word").alias("w"), F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("w"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")
    nearest = both.groupBy("w").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    forms = settled(words.join(nearest, F.col("word") == F.col("w"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = _roots(forms).withColumnRenamed("word", "w")
    return forms.join(roots, F.col("word") == F.col("w"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
