"""Finding personal data by weak supervision, with DataFrame functions only.

Patterns propose spans of text.  Labelers vote on each span: a format check, a gazetteer
of known prefixes and endings, cue words before the span, and the characters next to it.
No labels are needed: expectation-maximisation estimates how reliable each labeler is from
the votes alone, and the resulting probabilities train a small span classifier.  Spans that
pass their format check always count; the classifier adds others.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from centrifuge.llm.frames import settled

#: Kinds in the order in which spans with equal starts are listed, and their patterns.  Possessive repeats and the
#: look-behinds change no match; they keep long runs of digits or letters from being scanned again from each place.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
}
BASE = ("email", "ip", "card", "phone")

#: Known beginnings or endings: common mail domains' endings, issuer digits of payment cards, calling codes.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?:[1-9][0-9]?|1[0-9][0-9]|2[0-1][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|AKIA.*|gh[a-z]_.*|sk-.*)$",
}
#: Words shortly before a span that speak for it.
CUES = {
    "email": r"(?i)mail|contact|write to|reach",
    "ip": r"(?i)\bip\b|host|server|address|from",
    "card": r"(?i)card|visa|master|credit|account|payment",
    "phone": r"(?i)phone|call|tel|mobile|fax",
    "secret": r"(?i)(?:token|key|secret|passw\w*|credential\w*)\W*$",
}
LABELERS = ("format", "gazetteer", "cue", "border")
#: Numbers that one fold goes over.
STRETCH = 256
_MARK, _OTHER = "\x01", "\x02"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array of positive numbers, where ``add`` puts two totals together.

    A fold copies its result at every step, so short stretches are folded, then their totals.
    """
    def fold(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0).cast("bigint")), lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x))))

    def joined(parts: Column) -> Column:
        return _with(fold(F.transform(parts, lambda part: F.element_at(part, -1))), lambda before: F.flatten(F.transform(
            parts, lambda part, i: F.transform(F.slice(part, 2, STRETCH), lambda x: add(F.get(before, i), x)))))

    def stretches(numbers: Column) -> Column:
        last = F.greatest(F.size(numbers), F.lit(1)) - 1
        stretch = lambda at: F.transform(F.sequence(at, F.least(at + STRETCH - 1, last)), lambda i: F.get(numbers, i))
        return F.transform(F.sequence(F.lit(0), last, F.lit(STRETCH)), lambda at: fold(stretch(at)))

    return _with(values, lambda numbers: _with(stretches(numbers), joined))


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places in code points and up to 24 characters before them.

    Marks around the matches cut the text into pieces that are outside and inside of a match in turn.
    """
    def found(pieces: Column, ends: Column) -> Column:
        count = F.floor(F.size(pieces) / 2).cast("int")
        return F.transform(F.slice(F.sequence(F.lit(0), count), F.lit(2), count), lambda i: F.struct(
            F.get(ends, 2 * i - 2).alias("start"), F.get(ends, 2 * i - 1).alias("end"), F.get(pieces, 2 * i - 1).alias("value"),
            F.substring(F.get(pieces, 2 * i - 2), -24, 24).alias("before")))

    lengths = lambda pieces: F.transform(pieces, lambda piece: F.length(piece).cast("bigint"))
    return _with(F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1), lambda pieces: _with(
        _running(lengths(pieces), lambda total, x: total + x), lambda ends: found(pieces, ends)))


def _outermost(spans: Column) -> Column:
    """The spans that are certain or lie inside no longer span, in the order of the text.

    Spans come by start, longer ones first.  A reach orders them by end, then by length, so one lies
    inside another if the largest reach so far exceeds its own.
    """
    reach = lambda s: F.shiftleft(s["end"], 31) - s["start"]
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("shorter"), *(s[name].alias(name) for name in ("kind", "end", "base")))))

    def kept(spans: Column, farthest: Column) -> Column:
        return F.transform(F.filter(spans, lambda s, i: s["base"] | (F.get(farthest, i) <= reach(s))),
                           lambda s: F.struct(*(s[name].alias(name) for name in ("start", "kind", "end", "base"))))

    return F.array_sort(_with(ordered, lambda spans: _with(_running(F.transform(spans, reach), F.greatest), lambda farthest: kept(spans, farthest))))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _format_check(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(10, 15),
        "secret": value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    }[kind]


def candidate_spans(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id`` and ``spans``: all pattern matches with their votes (1 for, 0 against, -1 none)."""
    text = F.translate(F.coalesce("text", F.lit("")), _MARK, _OTHER)

    def judged(number: int, kind: str):
        def votes(match: Column) -> Column:
            value, before = match["value"], match["before"]
            vote = {
                "format": F.when(_format_check(kind, value), 1).otherwise(0),
                "gazetteer": F.when(value.rlike(GAZETTEER[kind]), 1).otherwise(0),
                "cue": F.when(before.rlike(CUES[kind]), 1).otherwise(-1),
                "border": F.when(before.rlike(r"[\p{L}\p{N}_]$"), 0).otherwise(1),
            }
            return F.struct(match["start"].alias("start"), F.lit(number).alias("kind"), match["end"].alias("end"),
                            *(vote[name].alias(name) for name in LABELERS))
        return votes

    spans = [F.transform(_matches(text, pattern), judged(i, kind)) for i, (kind, pattern) in enumerate(PATTERNS.items())]
    return documents.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def labeler_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that spans with each pattern of votes are personal data, by expectation-maximisation.

    ``patterns`` counts the spans per pattern.  A labeler votes for a true span with one
    probability and for a false one with another, independently of the other labelers; a
    vote of -1 says nothing.  The first guess is the share of votes in favour.
    """
    def share(votes):
        cast = [v for v in votes if v >= 0]
        return (sum(cast) + 0.5) / (len(cast) + 1)

    belief = {votes: share(votes) for votes in patterns}
    for _ in range(rounds):
        true = sum(belief[v] * n for v, n in patterns.items())
        total = sum(patterns.values())
        prior = (true + 1) / (total + 2)
        rates = []
        for i in range(len(LABELERS)):
            cast = {v: n for v, n in patterns.items() if v[i] >= 0}
            yes = sum(belief[v] * n * v[i] for v, n in cast.items()), sum((1 - belief[v]) * n * v[i] for v, n in cast.items())
            of = sum(belief[v] * n for v, n in cast.items()), sum((1 - belief[v]) * n for v, n in cast.items())
            rates.append(((yes[0] + 2) / (of[0] + 3), (yes[1] + 1) / (of[1] + 3)))
        for votes in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, (for_true, for_false) in zip(votes, rates):
                if vote >= 0:
                    odds += math.log(for_true / for_false) if vote else math.log((1 - for_true) / (1 - for_false))
            belief[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return belief


def _features(span: Column) -> list[Column]:
    """The classifier's features of a span: its votes and its length, each with its kind."""
    values = [F.concat(F.lit(f"{name}="), span[name].cast("string")) for name in LABELERS]
    values.append(F.concat(F.lit("length="), F.least(span["end"] - span["start"], F.lit(64).cast("bigint")).cast("string")))
    return [F.concat(span["kind"].cast("string"), F.lit(":"), value) for value in values]


def span_classifier(spans: DataFrame) -> dict[str, float]:
    """Log-odds per feature of a naive Bayes classifier trained on the labelers' combined votes.

    The spans shrink to one row per kind, vote pattern and length, so what reaches the driver
    is bounded by the number of such combinations, not by the data.
    """
    span = F.col("span")
    rows = spans.select(F.explode("spans").alias("span")).groupBy(
        span["kind"].alias("kind"), *(span[name].alias(name) for name in LABELERS), F.array(*_features(span)).alias("features")).count().collect()
    true, false = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for kind in {row.kind for row in rows}:
        own = [row for row in rows if row.kind == kind]
        patterns: dict[tuple[int, ...], int] = defaultdict(int)
        for row in own:
            patterns[tuple(row[name] for name in LABELERS)] += row["count"]
        belief = labeler_reliability(patterns)
        for row in own:
            sure = belief[tuple(row[name] for name in LABELERS)]
            for feature in (f"{kind}:all", *row.features):
                true[feature] += sure * row["count"]
                false[feature] += (1 - sure) * row["count"]
    weights = {f: math.log(true[f] / false[f]) for f in true}
    return {f: w if f.endswith(":all") else w - weights[f.split(":")[0] + ":all"] for f, w in weights.items()}


def personal_data(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id`` and ``spans array<struct<start, kind, end, base>>`` in the order of the text.

    Places are in code points, ends exclusive; ``kind`` is a name of ``PATTERNS``.  ``base`` spans
    match a pattern of ``BASE`` and pass its format check; the others are the classifier's,
    which adds none inside a longer span, such as the last digits of a phone number.  A null text
    has no spans.  Rows are treated one by one; other columns are ignored.
    """
    candidates = settled(candidate_spans(documents))
    weights = span_classifier(candidates)
    table = F.create_map(*(F.lit(x) for item in sorted(weights.items()) for x in item)) if weights else F.lit(None).cast("map<string,double>")
    weight = lambda feature: F.coalesce(F.element_at(table, feature), F.lit(0.0))
    is_base = lambda s: (s["kind"] < len(BASE)) & (s["format"] == 1)
    likely = lambda s: sum((weight(f) for f in _features(s)), weight(F.concat(s["kind"].cast("string"), F.lit(":all")))) > 0
    found = F.filter("spans", lambda s: is_base(s) | likely(s))
    judged = F.transform(found, lambda s: F.struct(*(s[name].alias(name) for name in ("start", "kind", "end")), is_base(s).alias("base")))
    names = F.array(*map(F.lit, PATTERNS))
    return candidates.select("doc_id", F.transform(_outermost(judged), lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))
