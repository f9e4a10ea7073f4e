"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that any policy (a set of rules) is a bit mask:
applying another policy, or asking what a policy would reject without one of its
rules, reads the ledger and never the texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from centrifuge.llm.frames import text_udf

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "n_upper bigint, n_lower bigint")

#: Rule name and the condition on the measurements under which a document fails it.  Bit i belongs to rule i;
#: append new rules, so that stored ledgers keep their meaning.
RULES = (
    ("too_short", lambda m: m.n_words < 50),
    ("repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    ("symbols", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    ("duplicate_lines", lambda m: (m.n_dup_lines >= 5) & (20 * m.n_dup_lines > m.n_words)),
    ("word_length", lambda m: m.word_chars > 20 * m.n_words),
    ("capitals", lambda m: m.n_upper > m.n_lower),
)
BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base": ("too_short", "repeated_windows"),
    "v1": tuple(BITS),
}

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))


def words_in_repeated_windows(words: list[bytes], width: int = 3) -> int:
    """Count the words that lie in a window of ``width`` words found at least twice in ``words``."""
    size = len(words)
    if size <= width:
        return 0
    place = dict(zip(words, range(size)))
    codes = np.fromiter(map(place.__getitem__, words), np.int64, size)
    window = codes
    for step in range(1, width):
        window = np.unique(window[:-1] * size + codes[step:], return_inverse=True)[1]
    repeated = np.bincount(window)[window] > 1
    covered = np.zeros(size, bool)
    for step in range(width):
        covered[step:step + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: bytes) -> tuple:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    seen: set[bytes] = set()
    duplicates = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            duplicates += line in seen
            seen.add(line)
    letters = len(text.decode(errors="replace")) - (len(text) - len(text.translate(None, _SPACE)))
    return (len(words), letters, len(text) - len(text.translate(None, _SYMBOLS)), duplicates,
            words_in_repeated_windows(words), len(text) - len(text.translate(None, _UPPER)),
            len(text) - len(text.translate(None, _UPPER.lower())))


def failure_bits(measures: Column) -> Column:
    """The rules that a struct of measurements fails, as a bit mask."""
    bits = F.lit(0).cast("bigint")
    for name, fails in RULES:
        bits = bits + F.when(fails(measures), BITS[name]).otherwise(0)
    return bits


def passes(failed: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under ``policy``."""
    return failed.bitwiseAND(F.lit(sum(BITS[rule] for rule in POLICIES[policy]))) == 0


def quality_ledger(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed``, the bit mask of failed rules.

    A null text counts as empty and so fails ``too_short``.  Repeated rows are
    judged one by one; an empty table gives an empty ledger; other columns are
    ignored.
    """
    measured = documents.select("doc_id", text_udf(measure, MEASURES)("text").alias("measures"))
    return measured.select("doc_id", "measures.*", failure_bits(F.col("measures")).alias("failed"))


def keep_accepted(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that ``policy`` keeps, with their columns unchanged."""
    measured = documents.withColumn("__measures", text_udf(measure, MEASURES)("text"))
    return measured.where(passes(failure_bits(F.col("__measures")), policy)).select(*documents.columns)


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of ``policy``: ``n_failed`` documents fail it, and ``n_only`` would be kept without it.

    The ledger shrinks to one row per failure pattern (at most two to the number
    of rules) before the rules are compared with it.
    """
    mask = F.lit(sum(BITS[rule] for rule in POLICIES[policy]))
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("pattern")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(BITS[rule]).cast("bigint").alias("bit"))
                                for rule in POLICIES[policy])))
    hits = patterns.select("pattern", "n", rules.alias("r")).select("pattern", "n", "r.*")
    return hits.groupBy("rule").agg(
        F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"))
