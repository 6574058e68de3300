"""Best-fit packing of documents into fixed-length training sequences, with conflicts.

A bin is one sequence. Documents come in order of decreasing size, and each goes into the
fullest bin that it fits and that may take it. A bin turns a document away when it holds
a copy of the same text, or when the document's source would get more than its share of the
bin. A document larger than the share is the only one of its source in a bin.

Open bins are kept by the room they have left. For each amount of room, each source and
each group of copies a bitmap tells which bins it concerns. The search starts at the
document's size and goes on to the next larger room until the bitmaps leave a bin.

A text longer than a bin fills whole bins with its pieces, and the rest is packed by its size. Rows
are dealt by hash to shards of about ``shard_rows``, each packed by one task, so copies
and sources spread over all shards. Nothing is dropped: empty and null texts take a place
without room, repeated rows are copies of each other, and rows may lack an id or source.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import SPACES, documents, stored
from murmur.llm.exact_dedup import text_digest
from murmur.session import ship_package

PLACES = "bin string, place int, doc_id long, start long, size long, source string"


class Bins:
    """Open bins of one shard, for documents in order of decreasing size."""

    def __init__(self, capacity: int, source_share: float):
        self.capacity, self.share = capacity, capacity * source_share
        self.room: list[int] = []
        self.with_room = [0] * (capacity + 1)  # by room left: bitmap of bins
        self.closed_to: dict[str | None, int] = defaultdict(int)  # by source: bitmap of bins
        self.closed: dict[str | None, list[tuple[float, int]]] = defaultdict(list)  # by source: heap of (-rest of its share, bin)
        self.has_text: dict[bytes, int] = defaultdict(int)  # by digest: bitmap of bins
        self.filled: dict[tuple[int, str | None], int] = defaultdict(int)
        self.rooms = 0  # bitmap of the amounts of room that some bin has

    def _tightest(self, size: int, barred: int) -> int | None:
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            if free := self.with_room[room] & ~barred:
                return (free & -free).bit_length() - 1
            rooms &= rooms - 1
        return None

    def _move(self, number: int, room: int | None, to: int) -> None:
        if room is not None:
            self.with_room[room] ^= 1 << number
            if not self.with_room[room]:
                self.rooms ^= 1 << room
        self.with_room[to] |= 1 << number
        self.rooms |= 1 << to

    def add(self, size: int, source: str | None, digest: bytes) -> int:
        """Place a document of at most the bin capacity; returns its bin."""
        closed = self.closed[source]
        while closed and -closed[0][0] >= size:
            self.closed_to[source] ^= 1 << heappop(closed)[1]
        number = self._tightest(size, self.closed_to[source] | self.has_text[digest])
        if number is None:
            number = len(self.room)
            self.room.append(self.capacity)
            self._move(number, None, self.capacity - size)
        else:
            self._move(number, self.room[number], self.room[number] - size)
        self.room[number] -= size
        self.has_text[digest] |= 1 << number
        self.filled[number, source] += size
        # Closed until a document comes that fits into the rest of the share.
        self.closed_to[source] |= 1 << number
        heappush(closed, (self.filled[number, source] - self.share, number))
        return number


def pack(docs: DataFrame, size: Column, capacity: int = 4096, source_share: float = 0.5, shard_rows: int = 20_000) -> DataFrame:
    """Pack documents (``doc_id``, ``text``, ``source``) of the given ``size`` into bins.

    Returns one row per piece of a document: its ``bin``, its ``place`` in the bin, and the
    ``start`` and ``size`` of the piece in the document, in the unit of ``size``.
    """
    ship_package(docs.sparkSession)
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            text_digest("text").alias("digest"),
        ),
        "sizes",
    )
    shards = max(1, -(-rows.count() // shard_rows))

    def fill(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        order = [("size", "descending"), ("doc_id", "ascending"), ("digest", "ascending"), ("source", "ascending")]
        shard = key[0].as_py()
        bins, whole, placed = Bins(capacity, source_share), 0, defaultdict(int)
        out = {name: [] for name in ("bin", "place", "doc_id", "start", "size", "source")}

        def put(name: str, *values) -> None:
            for column, value in zip(out.values(), (name, placed[name], *values), strict=True):
                column.append(value)
            placed[name] += 1

        rests = []
        for row in members.sort_by(order).to_pylist():
            full, rest = divmod(row["size"], capacity)
            for i in range(full):
                put(f"{shard}-w{whole}", row["doc_id"], i * capacity, capacity, row["source"])
                whole += 1
            if rest or not full:
                rests.append((rest, full * capacity, row))
        for rest, start, row in sorted(rests, key=lambda r: -r[0]):
            number = bins.add(rest, row["source"], row["digest"])
            put(f"{shard}-{number}", row["doc_id"], start, rest, row["source"])
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(out.values(), types, strict=True)], names=list(out))

    # The digest and id together deal copies to different shards.
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("digest", "doc_id"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(fill, PLACES)


def words_in(text: str) -> Column:
    """Number of words, a size that needs no tokenizer."""
    return F.size(F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), SPACES), lambda w: w != ""))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into bins of 4,096 words."""
    return pack(documents(spark, tables_dir), words_in("text"))
