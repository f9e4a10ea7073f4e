"""Byte-pair encoding and decoding with a public vocabulary, in time linear in the text.

The encoder walks a word from token to token.  One Aho-Corasick pass finds the tokens
that begin at each place; the longest is tried first.  A token may follow another only
if merging by rank would keep the two apart, which a table of seen pairs remembers.
If nothing fits, the walk takes back the last token and tries its next shorter one.
The result equals merging pairs in rank order.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

#: Words of which a task remembers the tokens; then it starts anew.
REMEMBERED_WORDS = 1 << 19


class PairEncoder:
    """Exact byte-pair encoding of single words over the merges of a vocabulary.

    ``merges`` lists pairs of tokens by rank.  ``suffix`` marks tokens that end a word;
    a word's last character and the mark are one symbol.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.suffix = suffix
        self.ids = {self._symbols(token): number for token, number in vocabulary.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        self.rank: dict[tuple[str, str], int] = {}
        self.made: dict[str, int] = {}
        for rank, pair in enumerate(merges):
            left, right = map(self._symbols, pair)
            self.rank[left, right] = rank
            self.halves[left + right] = left, right
            self.made[left + right] = rank
        self.tokens = ahocorasick.Automaton()
        for token in self.ids:
            self.tokens.add_word(token, len(token))
        self.tokens.make_automaton()
        self.shorter = {token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None) for token in self.ids}
        self.compatible: dict[tuple[str, str], bool] = {}

    def _symbols(self, token: str) -> str:
        """Write the last character and the end mark as one character of another range."""
        if self.suffix and token.endswith(self.suffix) and token != self.suffix:
            token = token[:-len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + 0x10000)
        return token

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging by rank leaves a border between two tokens that stand side by side.

        Undo the later of the two tokens' merges until single symbols meet at the border;
        on the way, a merge across it must not come before the one undone last.  Of equal
        merges that overlap, the left one comes first.
        """
        before = len(self.rank)
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            a, b = self.made.get(left, -1), self.made.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                before, left = a, self.halves[left][1]
            else:
                before, right = b + 1, self.halves[right][0]

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given as vocabulary characters without the end mark."""
        text = word[:-1] + chr(ord(word[-1]) + 0x10000) if self.suffix else word
        longest = {end - length: length for end, length in self.tokens.iter(text)}
        compatible, shorter = self.compatible, self.shorter
        place, size, path = 0, len(text), []
        token = text[:longest[-1]]
        while True:
            while token and path:
                pair = path[-1], token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._apart(*pair)
                if fits:
                    break
                token = shorter[token]
            if not token:
                token = path.pop()
                place -= len(token)
                token = shorter[token]
                continue
            path.append(token)
            place += len(token)
            if place == size:
                return [self.ids[token] for token in path]
            token = text[place:place + longest[place - 1]]


class TextCodec:
    """Encodes whole texts and decodes ids, like the ``tokenizers`` library with the same file.

    The library's own components clean a text and split it into words, so that their
    Unicode tables apply; merging is done here.  Neither cleaning nor splitting looks
    across white space, so the tokens of a piece between white space are remembered.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, added = settings["model"], settings["added_tokens"]
        self.library = Tokenizer.from_file(path)
        self.encoder = PairEncoder(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.special = {token["content"].encode(): token["id"] for token in added}
        self.borders = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")")
        names = {number: token for token, number in model["vocab"].items()} | {token["id"]: token["content"] for token in added}
        pieces = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.blob = b" ".join(pieces) + b" "
        self.offsets = [0]
        for piece in pieces:
            self.offsets.append(self.offsets[-1] + len(piece) + 1)
        self.known: dict[bytes, bytes] = {}
        self.words: dict[str, array] = {}

    def _words(self, piece: bytes) -> list[str]:
        """The clean words of text without white space; plain letters, with or without a mark after them, need no tables."""
        if piece.isalpha():
            return [piece.decode().lower()]
        if piece[:-1].isalpha() and piece[-1:] in b".,;:!?":
            return [piece[:-1].decode().lower(), piece[-1:].decode()]
        clean = self.library.normalizer.normalize_str(piece.decode(errors="replace"))
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]

    def _piece(self, piece: bytes) -> bytes:
        ids = array("I")
        for part in self.borders.split(piece) if self.borders.search(piece) else (piece,):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word in self._words(part):
                    known = self.words.get(word)
                    if known is None:
                        known = self.words[word] = array("I", self.encoder.encode(word))
                    ids.extend(known)
        return ids.tobytes()

    def encode(self, text: bytes) -> bytes:
        """Token ids of a UTF-8 text as unsigned 32-bit integers."""
        pieces = text.split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.words.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = self._piece(piece)
        return b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The text of ids: their tokens, found by offset in one string of all tokens, joined by spaces."""
        blob, offsets = self.blob, self.offsets
        return b"".join([blob[offsets[i]:offsets[i + 1]] for i in memoryview(ids).cast("I")])[:-1]


def default_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _with(frame: DataFrame, column: str) -> StructType:
    return StructType([*frame.schema.fields, *StructType.fromDDL(column).fields])


def token_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every text and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``tokenizer`` is the path of a vocabulary file that every executor can read.  A null
    text counts as empty.  Repeated rows are encoded one by one; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TextCodec(path)
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                ids = codec.encode(text or b"")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], kinds.names)

    digest_kinds = StructType.fromDDL("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    kinds = StructType([documents.schema["doc_id"], *digest_kinds.fields])
    return documents.select("doc_id", "text").mapInArrow(digests, kinds)


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The documents with ``tokens array<int>``, the ids of their text; other columns are unchanged."""
    path = tokenizer or default_tokenizer()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TextCodec(path)
        for batch in batches:
            ids = [codec.encode(text or b"") for text in batch["text"].cast(pa.binary()).to_pylist()]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, "tokens"])

    rest = documents.drop("tokens")
    return rest.mapInArrow(encoded, _with(rest, "tokens array<int>"))


def decode_tokens(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``tokens`` stand for; null tokens count as none."""
    path = tokenizer or default_tokenizer()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TextCodec(path)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], np.uint32).tobytes()).decode() for ids in batch["tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    rest = encoded.drop("decoded")
    return rest.mapInArrow(decoded, _with(rest, "decoded string"))
