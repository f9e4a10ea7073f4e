"""Removing runs of lines that stand earlier in the corpus, by a distributed suffix array over line ids.

Lines become ids, so a document is a sequence of numbers.  Prefix doubling ranks
every suffix by its first 1, 2, 4, ... lines; suffixes with equal ranks form an
interval that shares a prefix of that length.  Two overlapping ranks name a run of
any length.  A run of lines with enough words that stands earlier in the corpus is
deleted where it comes again; overlapping runs join up to maximal ones.

Only DataFrame functions are used.  Lines that occur once, and stretches of repeated
lines with too few words, leave before the first ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from centrifuge.llm.frames import settled

#: A line ends at a line break; blank lines that follow belong to the break.
BREAK = r"\n(?:\s*\n)?"
TEXT = ["doc_id", "version"]
STRETCH = [*TEXT, "stretch"]


def _ranked(keys: DataFrame, first: str, second: str, bucket) -> DataFrame:
    """Order-preserving numbers for distinct pairs: the bucket of the first part, then the rank inside it.

    Buckets keep the order of ``first``, so numbers compare like the pairs they stand for.
    """
    order = Window.partitionBy("bucket").orderBy(first, second)
    return keys.withColumn("bucket", bucket).select(
        first, second, (F.shiftleft("bucket", 40) + F.dense_rank().over(order)).alias("rank"))


def _doubled(suffixes: DataFrame, level: int) -> DataFrame:
    """Add ``rank<level>``: the rank by twice as many lines as ``rank<level - 1>``, null where they occur once."""
    order = Window.partitionBy(*STRETCH).orderBy("line_no")
    pairs = suffixes.withColumn("head", F.col(f"rank{level - 1}")).withColumn(
        "tail", F.lead("head", 1 << (level - 1)).over(order))
    repeated = pairs.where("head is not null and tail is not null").groupBy("head", "tail").count().where("count > 1")
    ranks = _ranked(repeated.select("head", "tail"), "head", "tail", F.shiftright("head", 40))
    return settled(pairs.join(ranks, ["head", "tail"], "left").drop("head", "tail").withColumnRenamed("rank", f"rank{level}"))


def _row(**columns):
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def _shortest_runs(suffixes: DataFrame, min_words: int) -> DataFrame:
    """For every line, the shortest runs of at least ``min_words`` words that end and that begin with it.

    Together these runs cover every longer one.  The second kind is the first kind
    read backwards, so both come from one pass over signed positions: a run ends at a
    line and begins after the last line that lies ``min_words`` words before it.
    """
    line_no = F.col("line_no")
    sides = suffixes.select(*STRETCH, F.explode(F.array(
        _row(side=F.lit(1), at=line_no, here=F.col("upto"), start=F.lit(0).cast("bigint"), lowest=F.col("top")),
        _row(side=F.lit(-1), at=-line_no, here=F.col("words") - F.col("upto"), start=-F.col("total"), lowest=-F.col("bottom"))
    )).alias("s")).select(*STRETCH, "s.*")
    marks = sides.select("*", F.explode(F.array(
        _row(asks=F.lit(0), place=F.col("here")), _row(asks=F.lit(1), place=F.col("here") - min_words))).alias("m")).select("*", "m.*")
    order = Window.partitionBy(*STRETCH, "side").orderBy("place", "asks", "at").rowsBetween(Window.unboundedPreceding, 0)
    found = marks.withColumn("before", F.last(F.when(F.col("asks") == 0, F.col("at")), ignorenulls=True).over(order))
    runs = found.where((F.col("asks") == 1) & (F.col("here") - F.col("start") >= min_words))
    begin = F.coalesce(F.col("before") + 1, "lowest")
    return runs.select(*STRETCH, F.when(F.col("side") == 1, begin).otherwise(-F.col("at")).alias("begin"),
                       F.when(F.col("side") == 1, F.col("at")).otherwise(-begin).alias("end")).distinct()


def repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines to delete, as ``(doc_id, version, line_no)``: those in a run of lines that stands earlier.

    A run counts if it has at least ``min_words`` words.  Earlier means a smaller
    ``doc_id``, then a smaller line number; runs may repeat within one document and
    overlap.  Rows without a ``doc_id`` or a text are passed over.  ``version`` is a hash of the text: rows equal in both are one
    document, so an exact repetition of a row loses nothing that the row keeps.
    """
    lines = documents.where("text is not null and doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", BREAK)).alias("line_no", "line"))
    lines = settled(lines.select(*TEXT, F.col("line_no").cast("bigint").alias("line_no"), F.xxhash64("line").alias("id"),
                                 F.xxhash64(F.lit(1), "line").alias("check"), F.regexp_count("line", F.lit(r"\S+")).alias("words")))
    repeated = lines.groupBy("id", "check").count().where("count > 1").select("id", "check")
    ids = _ranked(repeated, "id", "check", F.shiftrightunsigned("id", 52))
    known = lines.join(ids, ["id", "check"]).select(*TEXT, "line_no", "words", F.col("rank").alias("rank0")).dropDuplicates([*TEXT, "line_no"])
    in_text = Window.partitionBy(*TEXT).orderBy("line_no")
    stretches = known.withColumn("stretch", F.col("line_no") - F.row_number().over(in_text))
    whole = Window.partitionBy(*STRETCH)
    upto = whole.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    suffixes = settled(stretches.withColumns({
        "total": F.sum("words").over(whole), "top": F.min("line_no").over(whole), "bottom": F.max("line_no").over(whole),
        "upto": F.sum("words").over(upto)}).where(F.col("total") >= min_words))
    runs = settled(_shortest_runs(suffixes, min_words).withColumn("length", F.col("end") - F.col("begin") + 1))
    longest = runs.agg(F.max("length")).first()[0] or 0
    levels = max(longest, 1).bit_length()
    for level in range(1, levels):
        suffixes = _doubled(suffixes, level)
    ranks = suffixes.select(*STRETCH, "line_no", F.array(*(f"rank{i}" for i in range(levels))).alias("ranks"))
    level = F.length(F.bin("length")) - 1
    named = runs.withColumn("level", level).withColumn("second", F.col("end") + 1 - F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("level")))
    for column, at in (("head", "begin"), ("tail", "second")):
        named = named.join(ranks.withColumnRenamed("line_no", at), [*STRETCH, at]).withColumn(
            column, F.col("ranks")[F.col("level")]).where(F.col(column).isNotNull()).drop("ranks")
    place = F.struct("doc_id", "version", "begin")
    first = named.groupBy("length", "head", "tail").agg(F.min(place).alias("first"))
    later = named.join(first, ["length", "head", "tail"]).where(place > F.col("first"))
    return later.select(*TEXT, F.explode(F.sequence("begin", "end")).alias("line_no")).distinct()


def drop_repeated_lines(documents: DataFrame, min_words: int = 50, count: str = "removed_lines") -> DataFrame:
    """The documents without runs of lines that stand earlier in the corpus, plus the number of lines each lost.

    That number stands in the column ``count``, in place of one of that name in ``documents``.

    Texts that lose nothing stay as they are; in the others every kept line keeps the line break
    and the blank lines after it.  A text may end up empty.  Null texts stay null; ``n_chars``,
    where present, is counted anew for changed texts.  Other columns are untouched.
    """
    gone = repeated_lines(documents, min_words)
    before = F.coalesce(F.lag("line_no").over(Window.partitionBy(*TEXT).orderBy("line_no")), F.lit(-1))
    marks = gone.withColumn("mark", F.concat(F.repeat(F.lit("0"), (F.col("line_no") - before - 1).cast("int")), F.lit("1")))
    flags = marks.groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "mark")))["mark"].alias("marks"), F.count("*").alias("__removed"))
    flags = flags.select("__id", "__version", "__removed", F.split(F.array_join("marks", ""), "").alias("__flags"))
    joined = documents.withColumn("__hash", F.xxhash64("text")).join(
        flags, (F.col("doc_id") == F.col("__id")) & (F.col("__hash") == F.col("__version")), "left")
    flag = lambda i: F.coalesce(F.get("__flags", i), F.lit("0"))
    lines = F.zip_with(F.split("text", BREAK), F.regexp_extract_all("text", F.lit(BREAK), F.lit(0)),
                       lambda line, end: F.concat(line, F.coalesce(end, F.lit(""))))
    kept = F.array_join(F.filter(lines, lambda line, i: flag(i) == "0"), "")
    changed = F.col("__removed").isNotNull()
    out = joined.withColumn("text", F.when(changed, kept).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.select(*(name for name in documents.columns if name != count), F.coalesce("__removed", F.lit(0)).alias(count))
