"""Compressing vectors to short codes, with an Orchard search for the nearest codebook entry.

A vector of whole numbers is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position.  The search keeps, for every entry, a list
of all entries sorted by distance from it.  It walks the list of the best entry so far and
jumps to the list of a better one as soon as it meets it.  Entries it has compared are marked,
and it stops at entries farther than twice the current distance, none of which can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from centrifuge.llm.frames import settled

#: Whole numbers stay within this bound, so that the squared distances of vectors of 64 of them fit 64 bits.
LARGEST = 1 << 27
#: A label with at least this share of all rows gets its total by broadcast; there are at most as many as its inverse.
COMMON_SHARE = 1 / 1000


@dataclass(frozen=True)
class Codebook:
    """The entries for one position, with every entry's list of all entries by distance and those squared distances."""

    entries: np.ndarray
    order: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        order = np.argsort(between, axis=1, kind="stable")
        return cls(entries, order, np.take_along_axis(between, order, axis=1))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the lower of equally near ones, and the squared distance to it."""
        count = len(self.entries)
        best = np.zeros(len(parts), np.int64)
        near = ((parts - self.entries[0]) ** 2).sum(axis=1)
        row, own, radius, place = np.arange(len(parts)), best.copy(), near.copy(), np.zeros(len(parts), np.int64)
        marked = np.zeros((len(parts), count), bool)
        marked[:, 0] = True
        while len(row):
            other = self.order[own, place]
            going = self.gaps[own, place] <= 4 * radius
            new = np.flatnonzero(going & ~marked[row, other])
            met = other[new]
            marked[row[new], met] = True
            distance = ((parts[row[new]] - self.entries[met]) ** 2).sum(axis=1)
            better = (distance < radius[new]) | ((distance == radius[new]) & (met < own[new]))
            jumps = new[better]
            own[jumps], radius[jumps] = met[better], distance[better]
            place += 1
            place[jumps] = 0
            going &= place < count
            if not going.all():
                best[row[~going]], near[row[~going]] = own[~going], radius[~going]
                row, own, radius, place = row[going], own[going], radius[going], place[going]
        return best, near


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """``floor(256 * x)`` of every component, as vectors by parts by components of a part."""
    values = vectors.flatten().to_numpy().reshape(len(vectors), parts, -1)
    return np.clip(np.floor(256 * values), -LARGEST, LARGEST).astype(np.int64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` is neither null nor empty and holds only finite numbers, as doubles."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size("vector") > 0)).withColumn("vector", F.col("vector").cast("array<double>"))


def _improved(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Move every entry to the floor of the mean of its parts; unused entries stay.

    Each task returns one row per position and entry, and Spark adds them up.
    """
    parts, width = len(books), books[0].entries.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, len(books[0].entries), width + 1), np.int64)
        for batch in batches:
            values = _whole_numbers(batch["vector"], parts)
            for part, book in enumerate(books):
                entry, _ = book.nearest(values[:, part])
                np.add.at(totals[part], entry, np.column_stack([np.ones(len(entry), np.int64), values[:, part]]))
        part, entry = np.nonzero(totals[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, *totals[part, entry].T)], names)

    names = ["part", "entry", *(f"s{i}" for i in range(width + 1))]
    sums = vectors.select("vector").mapInArrow(summed, ", ".join(f"{name} bigint" for name in names))
    moved = [book.entries.copy() for book in books]
    for part, entry, count, *total in sums.groupBy("part", "entry").agg(*(F.sum(name) for name in names[2:])).collect():
        moved[part][entry] = [x // count for x in total]
    return [Codebook.of(entries) for entries in moved]


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> list[Codebook]:
    """A codebook per position, starting from the vectors with the smallest ids.

    ``vectors`` has ``id`` and a ``vector`` as ``usable_vectors`` returns it, all of one length, which
    ``parts`` must divide.  With fewer vectors than ``entries`` the codebooks are smaller; without any
    there are none.
    """
    first = vectors.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    if not first:
        return []
    if len(first[0].vector) % parts:
        raise ValueError(f"vectors of {len(first[0].vector)} components cannot be cut into {parts} equal parts")
    seeds = _whole_numbers(pa.array([row.vector for row in first], pa.list_(pa.float64())), parts)
    books = [Codebook.of(seeds[:, part]) for part in range(parts)]
    for _ in range(rounds):
        books = _improved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """``id, label`` with ``code``, an entry's number for each part, and ``error``, the squared distance to what the code stands for."""
    kinds = ", ".join(f"{name} {vectors.schema[name].dataType.simpleString()}" for name in ("id", "label"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _whole_numbers(batch["vector"], len(books))
            found = [book.nearest(values[:, part]) for part, book in enumerate(books)]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array([code.tobytes() for code in codes], pa.binary()),
                                              pa.array(sum(distance for _, distance in found))], ["id", "label", "code", "error"])

    return vectors.select("id", "label", "vector").mapInArrow(encoded, f"{kinds}, code binary, error bigint")


def decode_vectors(codes: DataFrame, books: list[Codebook]) -> DataFrame:
    """``codes`` with ``vector``, the approximate vector that each ``code`` stands for."""
    table = [[[x / 256 for x in entry] for entry in book.entries.tolist()] for book in books]

    def decoded(batch: pa.Array) -> pa.Array:
        return pa.array([None if code is None else [x for part, entry in zip(table, code) for x in part[entry]]
                         for code in batch.to_pylist()], pa.list_(pa.float64()))

    decoded.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return codes.withColumn("vector", F.arrow_udf(decoded, "array<double>")("code"))


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the ``error`` of all rows with the same ``label``; null is a label like any other.

    Labels with a large share of the rows are few, so their totals travel to the rows.  Only the
    rows of other labels are shuffled by label.
    """
    codes = settled(codes)
    totals = settled(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("size")))
    rows = totals.agg(F.sum("size")).first()[0] or 0
    same: Column = F.col("label").eqNullSafe(F.col("of"))
    common = F.broadcast(totals.where(F.col("size") >= COMMON_SHARE * rows).drop("size"))
    rare = totals.where(F.col("size") < COMMON_SHARE * rows).drop("size")
    return codes.join(common, same).union(codes.join(common, same, "left_anti").join(rare, same)).drop("of")


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256, in hex, of all entries' components in order of part, entry and place, joined by commas."""
    numbers = (str(x) for book in books for x in book.entries.ravel().tolist())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, list[Codebook]]:
    """Fit codebooks to ``vectors`` (``id, vector, label``) and encode every row with them.

    Returns ``id, label, code, error, label_error`` and the codebooks.  Components become
    ``floor(256 * x)`` within ±``LARGEST``.  Rows whose vector is null, empty or holds null or
    non-finite numbers take no part, nor do vectors of another length than that of the smallest id.
    Repeated rows are encoded one by one; other columns are ignored.  At most 256 entries fit a code.
    """
    usable = usable_vectors(vectors)
    first = usable.select("id", "vector").orderBy("id", "vector").first()
    usable = usable.where(F.size("vector") == (len(first.vector) if first else 0))
    books = fit_codebooks(usable, parts, entries, rounds)
    return with_label_error(encode_vectors(usable, books)), books
