"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Each document gets a 64-bit fingerprint.  Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, and linked documents form groups.  Copies
share a fingerprint, so the join works on distinct fingerprints only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from centrifuge.llm.components import component_labels
from centrifuge.llm.frames import settled, text_udf

SEED = 42
#: Node pairs that a task descends together at once; more are split and done in turn.
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(shingle)] if len(words) > shingle else [[b" ".join(words)]]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*columns))], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(packed.view(np.int64)[0])


def _descend(keys: np.ndarray, bounds: np.ndarray, depth: int, max_bits: int) -> Iterator[np.ndarray]:
    """Walk binary tries over sorted ``keys`` and yield index pairs of keys within ``max_bits`` bits.

    ``bounds`` holds one trie per row as a range of ``keys``; keys of a trie agree
    above their lowest ``depth`` bits.  A node is a range of keys.  Pairs of nodes
    go down together, one bit at a time, with the number of bits in which their
    paths differ; a pair over the budget is dropped with everything below it.
    """
    start, end = bounds[:, 0], bounds[:, 1]
    stack = [(depth, np.stack([start, end, start, end, np.zeros_like(start)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, errors = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if depth == 0 or single.all():
            left, right = a0[single], b0[single]
            near = (np.bitwise_count(keys[left] ^ keys[right]) <= max_bits) & (left < right)
            yield np.stack([left[near], right[near]])
            continue
        if single.any():
            stack.append((0, pairs[:, single]))
            a0, a1, b0, b1, errors = pairs[:, ~single]
        cut_a, cut_b = _first_one(keys, a0, a1, depth - 1), _first_one(keys, b0, b1, depth - 1)
        same = a0 == b0
        below = [np.stack(x) for x in ((a0, cut_a, b0, cut_b, errors), (cut_a, a1, cut_b, b1, errors),
                                       (a0, cut_a, cut_b, b1, errors + 1))]
        below.append(np.stack((cut_a, a1, b0, cut_b, errors + 1))[:, ~same])
        pairs = np.concatenate(below, axis=1)
        stack.append((depth - 1, pairs[:, (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= max_bits)]))


def _first_one(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """In each sorted range, whose keys agree above ``bit``, the first place whose key has ``bit`` set."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        one = (keys[np.minimum(middle, len(keys) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def _forest(size: int, pairs: Iterator[np.ndarray]) -> np.ndarray:
    """For ``size`` nodes, the smallest node that each one reaches over ``pairs``."""
    root = np.arange(size)
    for left, right in pairs:
        while len(left):
            a, b = root[left], root[right]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            apart = root[left] != root[right]
            left, right = left[apart], right[apart]
    return root


def _rotations(max_bits: int) -> list[tuple[int, list[int]]]:
    """Bit orders in which any two keys within ``max_bits`` agree on the leading half of the bits at least once.

    The 64 bits fall into ``2 * max_bits`` blocks or the next number that divides
    evenly enough; every choice of as many blocks as surely agree leads one order.
    """
    blocks = np.array_split(np.arange(64), max(2, 2 * max_bits))
    agree = len(blocks) - max_bits
    orders = []
    for leading in combinations(range(len(blocks)), agree):
        rest = [i for i in range(len(blocks)) if i not in leading]
        orders.append((sum(len(blocks[i]) for i in leading), [int(b) for i in (*leading, *rest) for b in blocks[i]]))
    return orders


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)``, a > b, that connect distinct ``fingerprint`` values within ``max_bits`` bits.

    Two keys within the budget agree on a known share of the bits in one of a few
    bit orders.  Each order puts those bits first, and the keys that agree on them
    form a trie of their own, joined with itself in one task.  A task returns a
    spanning forest of its links, so that large groups of similar keys cost as many
    rows as they have members.
    """
    if max_bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    orders = _rotations(max_bits)

    def reordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            for number, (lead, order) in enumerate(orders):
                moved = np.zeros_like(keys)
                for place, bit in enumerate(order):
                    moved |= ((keys >> np.uint64(bit)) & np.uint64(1)) << np.uint64(63 - place)
                trie = (moved >> np.uint64(64 - lead)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), number, np.int32)), pa.array(trie),
                     pa.array((moved & np.uint64((1 << (64 - lead)) - 1)).view(np.int64)), batch.column(0)],
                    ["bit_order", "trie", "path", "fingerprint"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_over: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([left_over, table]) if left_over else table
            tries = np.stack([table["bit_order"].to_numpy().astype(np.int64), table["trie"].to_numpy()])
            changes = np.flatnonzero((tries[:, 1:] != tries[:, :-1]).any(axis=0)) + 1
            last = int(changes[-1]) if len(changes) else 0
            left_over = table.slice(last)
            if last:
                yield from linked(table.slice(0, last), changes[:-1])
        if left_over:
            yield from linked(left_over, np.array([], np.int64))

    def linked(table: pa.Table, changes: np.ndarray) -> Iterator[pa.RecordBatch]:
        bounds = np.stack([np.append(0, changes), np.append(changes, len(table))], axis=1).astype(np.int64)
        bounds = bounds[bounds[:, 1] - bounds[:, 0] > 1]
        if not len(bounds):
            return
        depth = 64 - min(lead for lead, _ in orders)
        root = _forest(len(table), _descend(table["path"].to_numpy().view(np.uint64), bounds, depth, max_bits))
        moved = np.flatnonzero(root != np.arange(len(root)))
        keys = table["fingerprint"].to_numpy()
        a, b = keys[moved], keys[root[moved]]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    spread = fingerprints.mapInArrow(reordered, "bit_order int, trie bigint, path bigint, fingerprint bigint")
    tries = spread.repartition("bit_order", "trie").sortWithinPartitions("bit_order", "trie", "path")
    return tries.mapInArrow(joined, "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its ``fingerprint`` (bigint) and ``component_id``, the smallest id in its group.

    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated
    rows stay and share a group.  A null ``doc_id`` never names a group unless all its
    members lack one.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    hashed = settled(documents.select(
        "doc_id", text_udf(lambda text: (fingerprint(text, shingle),), "value bigint")("text").alias("f"))
        .select("doc_id", F.col("f.value").alias("fingerprint")))
    first = settled(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_labels(near_fingerprints(first.select("fingerprint"), max_bits))
    grouped = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    components = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    components = components.select("fingerprint", "component_id")
    return hashed.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest ``doc_id``; columns unchanged.

    Rows that share a ``doc_id`` count as one document.  Rows without one cannot be named and are left out.
    """
    groups = near_duplicates(documents, shingle, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns)
