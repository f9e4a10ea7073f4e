"""Mixing sources to target weights in fixed-length token blocks.

The words of a source, document after document, are packed into blocks of equal
length.  A mix is a list of slots: each output shard draws how many slots every
source fills, a pseudorandom permutation of the source's blocks says which block
a slot takes, and a join by block number finds the documents behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from centrifuge.llm.frames import settled

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> list[float]:
    """Split ``share`` of all words among sources by weight; none gets over ``most`` times its own size.

    ``weights`` repeat over the sources in their order.  What a full source cannot
    take goes to the others by weight until none is over its limit.
    """
    size = np.array(sizes, float)
    weight = np.resize(np.array(weights, float), len(size))
    limit, target = most * size, np.zeros(len(size))
    open_, rest = size > 0, min(share, most) * size.sum()
    while open_.any():
        given = rest * weight / weight[open_].sum()
        full = open_ & (given >= limit)
        if not full.any():
            target[open_] = given[open_]
            break
        target[full] = limit[full]
        rest -= limit[full].sum()
        open_ &= ~full
    return target.tolist()


def permuted(index: np.ndarray, size: int, key: list[int]) -> np.ndarray:
    """Where the pseudorandom permutation of ``range(size)`` named by ``key`` puts each ``index``.

    Four Feistel rounds permute the next power of four; indexes that land outside
    the range go round again.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, 4, np.uint64)
    value, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = value[outside] >> half, value[outside] & mask
        for turn in keys:
            mixed = (right + turn) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        value[outside] = (left << half) | right
        outside = value >= size
    return value.astype(np.int64)


def packed(documents: DataFrame) -> DataFrame:
    """Rows ``(doc_id, source, size, start)``: a document's words and where they begin in its source.

    Within a source, documents are ordered by a hash bucket, then by id.  The
    buckets number about the square root of the rows, so neither a bucket nor the
    list of buckets of a large source is big.
    """
    counted = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("bigint").alias("size"))
    largest = counted.groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("row"))
    sized = settled(largest.select("doc_id", "row.source", "row.size"))
    buckets = max(1, int(sized.count() ** 0.5))
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
               .select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                       F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("source", "bucket").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).select(
        "doc_id", "source", "size", (F.col("offset") + F.col("inside")).alias("start"))


def draw_slots(targets: DataFrame, block: int, seed: int, range_shards: int = 4096) -> DataFrame:
    """Slots ``(source_no, shard, block_no, words)`` of a mix: the first ``words`` words of a block go to a shard.

    ``targets`` has ``source_no``, ``source_size``, ``target`` and ``shards``.  A
    source takes all its blocks once or more and the rest of its target in permuted
    order; its last slot is cut to the words still missing.  How many of its slots
    each shard gets is a multinomial draw, first among ranges of ``range_shards``
    shards and then inside each range, so no task lists all shards of a source.
    """
    goal, size = F.round("target").cast("bigint"), F.greatest("source_size", F.lit(1))
    blocks_of = lambda words: F.ceil(words / block)
    whole = targets.withColumns({"passes": F.floor(goal / size), "rest": goal % size}).select(
        "source_no", "source_size", "rest", "passes", F.lit(0).cast("bigint").alias("shard"), F.col("shards").cast("bigint").alias("shards"),
        F.lit(0).cast("bigint").alias("first"), (F.col("passes") * blocks_of(F.col("source_size")) + blocks_of(F.col("rest"))).alias("drawn"))

    def dealt(width: int):
        """Deal the slots of every range of shards to parts of it that have ``width`` shards."""
        def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    start = np.arange(0, row.shards, width)
                    shards = np.minimum(width, row.shards - start)
                    drawn = np.random.default_rng([seed, width, row.source_no, row.shard]).multinomial(row.drawn, shards / row.shards)
                    yield pd.DataFrame({"source_no": row.source_no, "source_size": row.source_size, "rest": row.rest, "passes": row.passes,
                                        "shard": row.shard + start, "shards": shards, "first": row.first + np.cumsum(drawn) - drawn, "drawn": drawn})
        return deal

    def slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame[frame["drawn"] > 0].itertuples():
                whole, part = divmod(row.source_size, block)
                blocks = whole + (part > 0)
                slot = np.arange(row.first, row.first + row.drawn)
                turn, place = slot // blocks, slot % blocks
                chosen = place.copy()
                for one in np.unique(turn):
                    these = (turn == one) & (place < whole)
                    chosen[these] = permuted(place[these], whole, [seed, row.source_no, one])
                words = np.where(turn < row.passes, block, np.clip(row.rest - place * block, 0, block))
                yield pd.DataFrame({"source_no": row.source_no, "shard": row.shard, "block_no": chosen, "words": words})

    # A few bytes here become many slots, so the number of tasks is set and not left to the size of the rows.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = whole.mapInPandas(dealt(range_shards), whole.schema).repartition(tasks, "source_no", "shard")
    return ranges.mapInPandas(dealt(1), whole.schema).repartition(tasks, "source_no", "shard").mapInPandas(
        slots, "source_no int, shard bigint, block_no bigint, words bigint")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                block: int = 256, shard_blocks: int = 4096, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``documents``; returns the packed documents and the pieces of them that the mix takes.

    The first frame has ``doc_id, source, size, source_size, target``; the second
    ``doc_id, shard, first_word, n_words``: a run of a document's words in an output
    shard, counted from 0.  No word is taken more often than ``most``, rounded up.
    Sources are ordered by code point, null last.  Null and empty texts have size 0
    and are never taken; an empty table gives empty frames.  Rows that share a
    ``doc_id``, null included, are one document with the text of the longest.
    """
    spark = documents.sparkSession
    rows = settled(packed(documents))
    sources = rows.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    goals = source_targets([row.n for row in sources], weights, share, most)
    shards = max(1, round(sum(goals) / (block * shard_blocks)))
    table = [(i, row.source, row.n, goal, shards) for i, (row, goal) in enumerate(zip(sources, goals))]
    targets = spark.createDataFrame(table, "source_no int, s string, source_size bigint, target double, shards int")
    rows = rows.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("s")))
    end = F.col("start") + F.col("size")
    blocks = rows.where("size > 0").select(
        "source_no", "doc_id", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block_no"))
    slots = draw_slots(targets.repartition(max(1, min(len(sources), 200))), block, seed)
    low = F.greatest("start", F.col("block_no") * block)
    high = F.least("end", F.col("block_no") * block + F.col("words"))
    pieces = blocks.join(slots.hint("merge"), ["source_no", "block_no"]).where(high > low).select(
        "doc_id", "shard", (low - F.col("start")).alias("first_word"), (high - low).alias("n_words"))
    return rows.select("doc_id", "source", "size", "source_size", "target"), pieces


def taken_words(documents: DataFrame, **options) -> DataFrame:
    """Per document ``doc_id, size, source_size, target`` and ``taken``, the words of it that the mix holds."""
    rows, pieces = mix_sources(documents, **options)
    taken = pieces.groupBy(F.col("doc_id").alias("id")).agg(F.sum("n_words").alias("words"))
    return rows.join(taken, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).alias("taken"))


def cut_words(text: bytes, runs: list[dict]) -> bytes:
    """The given runs of words of ``text``, with the white space inside each, joined by line breaks."""
    spans = [word.span() for word in re.finditer(WORD.encode(), text)]
    return b"\n".join(text[spans[run["first_word"]][0]:spans[run["first_word"] + run["n_words"] - 1][1]] for run in runs)


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents as the mix holds them: ``text`` has the taken words, as often as they are taken.

    Pieces of a document follow one another in the order of its words, separated by a
    line break; white space inside a piece stays.  Documents of which nothing is taken
    are left out, and so are rows without a ``doc_id``.  ``doc_id`` must be unique.
    ``n_chars``, where present, is counted anew.
    """
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        parts = zip(texts.cast(pa.binary()).to_pylist(), runs.to_pylist())
        return pa.array([cut_words(text, of_text) for text, of_text in parts], pa.binary()).cast(pa.string())

    cut.__annotations__ = {"texts": pa.Array, "runs": pa.Array, "return": pa.Array}
    _, pieces = mix_sources(documents, **options)
    runs = pieces.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("__runs"))
    mixed = documents.join(runs, "doc_id").withColumn("text", F.arrow_udf(cut, "string")("text", "__runs"))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*documents.columns)
