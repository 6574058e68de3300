"""Packing of token ids into sequences of one length, with as little padding as possible.

Documents are tokenized and cut at multiples of the sequence length. What is left of each
is shorter than a sequence and waits in a pool. A sequence starts with the longest waiting
piece; a subset-sum table over the lengths in the pool then finds the pieces that come
closest to filling it. The table is one bitmap of reachable sums per length, and walking it
backwards tells how many pieces of each length were used. Where no choice fills a sequence
exactly, a longer piece is cut to close the gap.

Each task packs the rows it reads, so nothing is shuffled and a long or frequent text
concerns one task only for as long as it takes to read it. The pool is bounded. The pieces
that remain at the end of a task fill sequences whose lengths are powers of two, which need
no padding.

A null text is an empty one and still gets its end id. Repeated rows are packed each for
itself, and rows may lack an id. An empty table gives no pieces.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import BYTE_SYMBOLS, documents, send_small_batches
from murmur.session import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Tokens that wait in a task's pool before sequences are filled.
POOL_TOKENS = 4_000_000
#: Words that a worker remembers, and how long they may be.
REMEMBERED, REMEMBERED_CHARS = 500_000, 64

#: Marks where a text may be split; a text that contains it is tokenized whole.
_CUT = "\x00"
#: A word, some marks or a line break, which the tokenizer takes as one unit.
_UNIT = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,;:!?]+|\n")
#: A space before more white space or the end of the text belongs to what surrounds it.
_WHOLE = r"\x00| (?:[\s\x0B\x1C-\x1F\x{85}\p{Z}]|$)"


class Remembered(dict):
    """What ``find`` returned for each short key, forgotten when it becomes too much."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self.find(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class TextIds:
    """Token ids of texts by a byte-level BPE tokenizer that splits texts into words first.

    Texts are cut at places where it always splits, and every distinct piece is tokenized once.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.pieces = Remembered(self._tokenize)

    def _tokenize(self, piece: str) -> bytes:
        if not _UNIT.fullmatch(piece):
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        elif piece.isascii():
            ids = [t.id for t in self.tokenizer.model.tokenize(piece.replace(" ", "Ġ").replace("\n", "Ċ"))]
        else:
            symbols = piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            ids = [t.id for t in self.tokenizer.model.tokenize(symbols)]
        return array("I", ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """The ids of each text and an end id, as little-endian 32-bit integers."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE)
        cut = pc.replace_substring(pc.if_else(whole, "", texts), " ", f"{_CUT} ")
        cut = pc.replace_substring_regex(cut, r"([a-z])([.,])", rf"\1{_CUT}\2")
        cut = pc.replace_substring_regex(cut, r"\.\n([A-Z])", f".{_CUT}\n{_CUT}\\1")
        split = pc.split_pattern(cut, _CUT)
        words = split.flatten().dictionary_encode()
        known = [self.pieces[w] for w in words.dictionary.to_pylist()]
        ids = [known[i] for i in words.indices.to_numpy().tolist()]
        ends, end = split.offsets.to_numpy().tolist(), array("I", [end_id]).tobytes()
        out = [b"".join(ids[a:b]) + end for a, b in zip(ends, ends[1:], strict=False)]
        for i in np.nonzero(whole.to_numpy(zero_copy_only=False))[0].tolist():
            out[i] = self._tokenize(texts[i].as_py()) + end
        return out


@functools.lru_cache(maxsize=1)
def _text_ids(tokenizer: str) -> TextIds:
    """One memory of words per Python worker, kept from task to task."""
    return TextIds(tokenizer)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


class Pool:
    """Pieces shorter than a sequence, by length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0  # bitmap of the lengths that are waiting
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        self.waiting[piece.length].append(piece)
        self.lengths |= 1 << piece.length
        self.tokens += piece.length

    def take(self, length: int) -> Piece:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece

    def closest(self, room: int) -> list[int]:
        """Lengths of waiting pieces whose sum comes closest to ``room`` without exceeding it."""
        fits = (1 << room + 1) - 1
        sums, steps, left = 1, [], self.lengths & fits
        while left and not sums >> room & 1:
            length = left.bit_length() - 1
            left ^= 1 << length
            steps.append((length, sums))
            for _ in range(min(len(self.waiting[length]), room // length)):
                sums |= sums << length & fits
        total, chosen = sums.bit_length() - 1, []
        for length, before in reversed(steps):
            while not before >> total & 1:
                total -= length
                chosen.append(length)
        return chosen

    def sequence(self) -> list[Piece]:
        """One full sequence; what the pool still holds when it cannot fill one."""
        pieces = [self.take(self.lengths.bit_length() - 1)]
        pieces += [self.take(n) for n in self.closest(self.capacity - pieces[0].length)]
        gap = self.capacity - sum(p.length for p in pieces)
        if gap and self.lengths:
            # Every waiting piece is longer than the gap, or it would have been chosen.
            head, tail = self.take(self.lengths.bit_length() - 1).cut(gap)
            pieces.append(head)
            self.add(tail)
        return pieces


def halved(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Deal pieces out to sequences whose lengths are powers of two, the longest first."""
    left = sum(p.length for p in pieces)
    waiting = pieces[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        sequence = []
        while room:
            piece = waiting.pop()
            if piece.length > room:
                piece, tail = piece.cut(room)
                waiting.append(tail)
            sequence.append(piece)
            room -= piece.length
        yield sequence


def pack_tokens(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Tokenize ``text`` and pack the ids into sequences of ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file. Returns one row per piece: the part of
    the document it holds (``doc_id``, ``start``, ``length``, ``ids`` as little-endian 32-bit
    integers), the document's ``doc_tokens``, and its place (``sequence_id``, ``offset``).
    """
    ship_package(docs.sparkSession)
    send_small_batches(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = _text_ids(tokenizer), Pool(capacity)
        number = TaskContext.get().partitionId() << 33
        out: list[tuple] = []

        def put(sequence: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for p in sequence:
                out.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, number, offset))
                offset += p.length
            number += 1

        def written() -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"], end_id), strict=True):
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = Piece(doc_id, start, ids[4 * start : 4 * (start + capacity)], total)
                    if piece.length == capacity:
                        put([piece])
                    else:
                        pool.add(piece)
            if pool.tokens > POOL_TOKENS:
                while pool.tokens > POOL_TOKENS // 2:
                    put(pool.sequence())
            yield written()
        while pool.tokens >= capacity:
            put(pool.sequence())
            if len(out) > 10_000:
                yield written()
        if pool.tokens:
            for sequence in halved(pool.sequence()):
                put(sequence)
        yield written()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = f.read()
    pieces = pack_tokens(documents(spark, tables_dir), tokenizer, end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
