"""Packing documents into training sequences of a fixed number of tokens, best two fit.

A sequence is filled greedily with the longest documents that fit.  If room is left, its
smallest document makes way for two others that fill the larger gap more tightly.  Documents
of equal length are interchangeable, so the plan is made on the number of documents of each
length, for many equal sequences at a time.  Its size depends on the length of a sequence,
not on the number of documents.  Spark numbers the documents of each length, and the number
says where a document goes.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from centrifuge.llm.frames import settled
from centrifuge.llm.tokens import default_tokenizer

#: Pieces of text whose tokens a task remembers before it starts anew, and bytes of text that it encodes at a time.
REMEMBERED_PIECES = 1 << 19
BYTES_AT_ONCE = 1 << 23
#: A piece of UTF-8 text that is one word of the letters A to Z and À to ÿ, with or without a mark behind it.
#: Tokens that end a word have the ending below.
PLAIN = re.compile(rb"((?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+)([.,;:!?]?)")
WORD_END = "</w>"


def _largest_fitting(left: np.ndarray) -> np.ndarray:
    """For every room, the largest length of which documents are left and that fits into it (0: none)."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def _better_pair(left: np.ndarray, least: int, room: int) -> tuple[int, int] | None:
    """Two lengths whose sum comes closest to ``room`` and exceeds ``least``, if there are any."""
    fitting = _largest_fitting(left[:room + 1])
    first = np.flatnonzero(left[:room] > 0)
    second = fitting[room - first]
    alone = (second == first) & (left[first] < 2)
    second = np.where(alone, fitting[np.maximum(first - 1, 0)], second)
    total = np.where(second > 0, first + second, 0)
    best = total.argmax() if len(total) else 0
    return (int(first[best]), int(second[best])) if len(total) and total[best] > least else None


def packing_plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """How to pack ``counts[n]`` documents of every length n into sequences of ``len(counts) - 1`` tokens.

    Returns kinds of sequences, each as the number of them and the documents of each length
    in one.  Each kind repeats until one of its lengths runs short, so there are at most about
    ``capacity * log(capacity)`` kinds, however many documents there are.
    """
    left, plan = counts.astype(np.int64), []
    while left.any():
        fitting = _largest_fitting(left)
        inside: dict[int, int] = {}
        gap = len(left) - 1
        length = int(fitting[gap])
        while length:
            inside[length] = min(int(left[length]), gap // length)
            gap -= length * inside[length]
            length = int(fitting[min(gap, length - 1)])
        if gap:
            smallest = min(inside)
            rest = left.copy()
            for length, number in inside.items():
                rest[length] -= number - (length == smallest)
            pair = _better_pair(rest, smallest, gap + smallest)
            if pair:
                for length, change in ((smallest, -1), (pair[0], 1), (pair[1], 1)):
                    inside[length] = inside.get(length, 0) + change
                inside = {length: number for length, number in inside.items() if number}
        times = min(int(left[length]) // number for length, number in inside.items())
        for length, number in inside.items():
            left[length] -= times * number
        plan.append((times, inside))
    return plan


def _numbered(pieces: DataFrame, keys: list[str]) -> tuple[DataFrame, np.ndarray]:
    """Number the rows of each ``length`` from 0 as ``number``, and count them by length.

    Hash buckets, about as many as the square root of the rows, cut each length into parts, so
    that a length which very many documents share is not numbered in one place.
    """
    buckets = max(1, int(pieces.count() ** 0.5))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*keys))
    numbered = pieces.withColumn("inside", inside).join(offsets, ["length", "bucket"])
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = np.zeros(max(counts, default=0) + 1, np.int64)
    table[list(counts)] = list(counts.values())
    return numbered.withColumn("number", F.col("before") + F.col("inside") - 1).drop("bucket", "inside", "before"), table


def pack(pieces: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of ``capacity`` tokens that holds a piece, and where it begins there.

    ``pieces`` has a ``length`` of 1 to ``capacity``; ``keys`` tell its rows apart.  The pieces of a
    sequence follow one another without gaps.  Rows that are equal in all keys may trade places.
    """
    pieces = settled(pieces)
    numbered, counts = _numbered(pieces, keys)
    plan = packing_plan(np.concatenate([counts, np.zeros(capacity + 1 - len(counts), np.int64)]))
    entries, used, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for times, inside in plan:
        offset = 0
        for length, number in sorted(inside.items(), reverse=True):
            entries.append((length, used[length], number, sequences, offset))
            used[length] += times * number
            offset += length * number
        sequences += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    begins = (table[0] << 48) + table[1]

    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        _, first, each, sequence, offset = table[:, np.searchsorted(begins, (length << 48) + number, "right") - 1]
        turn, place = np.divmod(number - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array(offset + place * length)], ["sequence_id", "offset"])

    placed.__annotations__ = {"lengths": pa.Array, "numbers": pa.Array, "return": pa.Array}
    where = F.arrow_udf(placed, "sequence_id bigint, offset bigint")(F.col("length").cast("bigint"), "number")
    return numbered.withColumn("place", where).select(*pieces.columns, "place.sequence_id", "place.offset")


class _Encoder:
    """Encodes many texts with the ``tokenizers`` library, each distinct piece between white space once.

    Most pieces are a plain word with or without a mark behind it.  Their new words are encoded
    together and told apart by the tokens that end a word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        names = self.library.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[number for name, number in names.items() if name.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}
        self.words = {b"": b""}

    def _learn_words(self, words: list[bytes]) -> None:
        groups = [words[start:start + 100] for start in range(0, len(words), 100)]
        texts = [b" ".join(group).decode() for group in groups]
        for group, encoding in zip(groups, self.library.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoding.ids, np.uint32)
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            blob = ids.tobytes()
            self.words.update((word, blob[a:b]) for word, a, b in zip(group, [0, *ends], ends))

    def _learn(self, pieces: list[bytes]) -> None:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
            self.words = {b"": b""}
        new = [piece for piece in pieces if piece not in self.known]
        plain = [match.groups() for match in map(PLAIN.fullmatch, new) if match]
        self._learn_words(list({part for both in plain for part in both}.difference(self.words)))
        self.known.update((word + mark, self.words[word] + self.words[mark]) for word, mark in plain)
        others = [piece for piece in new if piece not in self.known]
        found = self.library.encode_batch_fast([piece.decode() for piece in others], add_special_tokens=False)
        self.known.update((piece, array("I", encoding.ids).tobytes()) for piece, encoding in zip(others, found))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The token ids of each text as unsigned 32-bit integers.

        Arrow finds the distinct pieces, and their ids are laid out in the order of the texts.
        """
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        distinct = pieces.dictionary.cast(pa.binary()).to_pylist()
        self._learn(distinct)
        found = [self.known[piece] for piece in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        place = pieces.indices.to_numpy()
        size = sizes[place]
        ends = np.append(0, np.cumsum(size))
        index = np.repeat((np.cumsum(sizes) - sizes)[place] - ends[:-1], size) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), np.uint32)[index]
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def token_pieces(documents: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0,
                 with_tokens: bool = False) -> DataFrame:
    """The documents as token ids, each closed by ``end_id``, in pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``tokens``.  Only longer
    documents are cut.  ``tokenizer`` is the path of a vocabulary with word ends that drops white
    space; every executor must be able to read it.  A null text counts as empty and gives ``end_id`` alone.
    Other columns are ignored.
    """
    path, end, step = tokenizer or default_tokenizer(), array("I", [end_id]).tobytes(), 4 * capacity
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(path)
        for batch in batches:
            texts = batch["text"].fill_null("")
            group = np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
            for first, last in zip(cuts, cuts[1:]):
                rows = []
                for place, ids in enumerate(encoder.encode(texts.slice(first, last - first)), first):
                    ids += end
                    for at in range(0, len(ids), step):
                        part = ids[at:at + step]
                        rows.append((place, at // step, at // 4, len(part) // 4, zlib.crc32(part), part))
                places, *numbers, parts = zip(*rows)
                columns = [batch["doc_id"].take(pa.array(places)), *map(pa.array, numbers, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if with_tokens:
                    ends = np.cumsum([0, *numbers[2]], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["tokens"] if with_tokens else [])]
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return documents.select("doc_id", "text").mapInArrow(cut, schema + (", tokens array<int>" if with_tokens else ""))


def packed_pieces(documents: DataFrame, capacity: int = 2048, tokenizer: str | None = None, with_tokens: bool = False) -> DataFrame:
    """Where every document goes: ``token_pieces`` with ``sequence_id`` and ``offset``.

    An empty table gives an empty result.  Repeated rows are packed one by one.
    """
    pieces = token_pieces(documents, capacity, tokenizer, with_tokens=with_tokens)
    return pack(pieces, capacity, ["doc_id", "piece", "ids_crc32"])


def training_sequences(documents: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, doc_ids, tokens``, with at most ``capacity`` tokens in each."""
    pieces = packed_pieces(documents, capacity, tokenizer, with_tokens=True)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.tokens").alias("tokens"))
