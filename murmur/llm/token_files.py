"""Token-id files with constant-time access by document key.

Documents are sorted by ``doc_id`` and tokenized into shards. A shard is two files:

- ``.ids``: the ids of its documents one after another, as little-endian unsigned
  integers of 16 bits (32 for a vocabulary of more than 65,536), nothing between;
- ``.index``: NumPy arrays. A minimal perfect hash gives each key a slot of its own;
  the slot holds the key's fingerprint, the position of its first id and its id count.

The hash has levels of bit arrays. At each level a key sets one bit; keys that collide
go on to the next level, and the rank of a key's bit is its slot. A foreign key that
lands on a slot is told by the fingerprint.

A table of shards (first key, file names, sizes) finds the shard of a key. A null text
is empty; every document gets an end id. Documents that repeat an id are stored side by
side and read together. Documents with a null id are stored first and have no key.
"""

from __future__ import annotations

import functools
import io
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import BYTE_SYMBOLS, documents, send_small_batches, stored
from murmur.llm.files import new_file, open_folder
from murmur.session import fresh_dir, ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = "name string, first_key long, n_docs long, n_ids long"
#: Words whose ids a worker remembers from its latest texts, and as many from before.
REMEMBERED_WORDS = 400_000

#: Latin letters, then ASCII punctuation; an apostrophe may start a contraction.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """One memory of words per Python worker, kept from task to task."""
    return WordIds(tokenizer)


class WordIds(dict):
    """Ids by word, packed as bytes; words are tokenized when first seen.

    The tokenizer drops white space and never joins across it, so the ids of a text are
    those of its words. Plain Latin words skip the tokenizer's normalisation, which for
    them is lower-casing.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(f"<{self.code}")
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.punctuation: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.older.get(word) or self._tokenize(word)
        return found

    def _tokenize(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif plain[2]:
            return self[plain[1]] + self._marks(plain[2])
        elif word.isascii():
            return self._pack(self.model.tokenize(word.lower()))
        else:
            symbols = word.lower().encode().decode("latin-1").translate(BYTE_SYMBOLS)
            return self._pack(self.model.tokenize(symbols))
        return array(self.code, ids).tobytes()

    def _marks(self, marks: str) -> bytes:
        if marks not in self.punctuation:
            self.punctuation[marks] = self._pack(self.model.tokenize(marks))
        return self.punctuation[marks]

    def _pack(self, tokens: list) -> bytes:
        return array(self.code, [t.id for t in tokens]).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each with an end id, and their counts.

        Each distinct word of the batch is looked up once.
        """
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
            self.punctuation.clear()
        # A space before the mark that ends a word changes no id but leaves fewer distinct words.
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([a-z])([.,])([ \n])", r"\1 \2\3")
        split = pc.ascii_split_whitespace(apart)
        words = split.flatten().dictionary_encode()
        known = [self[w] for w in words.dictionary.to_pylist()]
        ids = np.frombuffer(b"".join(known), self.dtype)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.dtype.itemsize
        firsts = np.cumsum(sizes) - sizes
        at = words.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        # Position of every id of every word: the word's first id, then the next ones.
        places = np.repeat(firsts[at] - ends + sizes[at], sizes[at]) + np.arange(ends[-1] if at.size else 0)
        behind = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return np.insert(ids[places], behind[1:], end_id), np.diff(behind) + 1


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits for each key and seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return _mixed(keys, 1_000_003).astype(np.uint32)


class PerfectHash:
    """A minimal perfect hash: distinct keys to the slots 0 to n - 1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits) - 1)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while left.size:
            size = left.size * 2
            at = _mixed(left, len(levels)) % np.uint64(size)
            counts = np.bincount(at.astype(np.int64), minlength=size)
            levels.append(counts == 1)
            left = left[counts[at] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for foreign keys -1 or any slot."""
        found = np.full(keys.size, -1, np.int64)
        open_ = np.arange(keys.size)
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = _mixed(keys[open_], level) % np.uint64(bits.size)
            hit = bits[at]
            found[open_[hit]] = rank[at[hit]]
            open_ = open_[~hit]
        return found


def _write_index(uri: str, name: str, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
    index = PerfectHash.build(keys)
    slots = index.slots(keys)
    columns = {"fingerprints": _fingerprints(keys), "starts": starts, "counts": counts}
    columns = {k: v[np.argsort(slots)] for k, v in columns.items()}
    levels = {f"level{i}": np.packbits(bits) for i, bits in enumerate(index.levels)}
    packed = io.BytesIO()
    np.savez(packed, sizes=np.array([b.size for b in index.levels], np.int64), **levels, **columns)
    store, folder = open_folder(uri)
    with store.open_output_stream(f"{folder}/{name}.index", compression=None) as f:
        f.write(packed.getvalue())


class ShardReader:
    """Keyed access to one shard."""

    def __init__(self, uri: str, name: str, dtype: str):
        store, folder = open_folder(uri)
        with store.open_input_file(f"{folder}/{name}.index") as f:
            with np.load(io.BytesIO(f.read())) as index:
                self.index = {k: index[k] for k in index.files}
        sizes = self.index["sizes"]
        self.hash = PerfectHash([np.unpackbits(self.index[f"level{i}"], count=n).astype(bool) for i, n in enumerate(sizes)])
        self.ids = store.open_input_file(f"{folder}/{name}")
        self.dtype = np.dtype(dtype)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the shard lacks."""
        slots = self.hash.slots(keys)
        if not self.index["fingerprints"].size:
            return slots
        known = self.index["fingerprints"][slots] == _fingerprints(keys)
        return np.where(known, slots, -1)

    def read(self, slot: int) -> tuple[int, np.ndarray]:
        """The position of a slot's first id in the shard, and its ids."""
        start, count = int(self.index["starts"][slot]), int(self.index["counts"][slot])
        width = self.dtype.itemsize
        return start, np.frombuffer(self.ids.read_at(count * width, start * width), self.dtype)


def write_token_files(docs: DataFrame, tokenizer: str, uri: str, end_id: int) -> DataFrame:
    """Tokenize ``text`` and write shards in ascending ``doc_id`` order into the folder ``uri``.

    ``tokenizer`` is the content of a tokenizer file. Returns the table of shards.
    """
    ship_package(docs.sparkSession)
    send_small_batches(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, name, out = None, None, None
        keys, counts = [], []
        for batch in batches:
            if out is None:
                words = _word_ids(tokenizer)
                name, out = new_file(uri, ".ids")
            keys += batch["doc_id"].to_pylist()
            ids, sizes = words.encode(batch["text"], end_id)
            counts.append(sizes)
            out.write(ids.tobytes())
        if out is None:
            return
        out.close()
        sizes = np.concatenate(counts)
        starts = np.cumsum(sizes) - sizes
        without = keys.count(None)
        # Rows that share a key are neighbours: one entry covers them.
        distinct, first = np.unique(np.array(keys[without:], np.int64), return_index=True)
        totals = np.add.reduceat(sizes[without:], first) if distinct.size else distinct
        _write_index(uri, name, distinct, starts[without:][first], totals)
        first_key = int(distinct[0]) if distinct.size else None
        yield pa.RecordBatch.from_pydict(
            {
                "name": [name],
                "first_key": pa.array([first_key], pa.int64()),
                "n_docs": pa.array([len(keys)], pa.int64()),
                "n_ids": pa.array([int(sizes.sum())], pa.int64()),
            }
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, SHARDS), "token-shards")


def read_token_files(keys: DataFrame, shards: DataFrame, uri: str, dtype: str = "<u2") -> DataFrame:
    """Look up ``doc_id`` keys: (``doc_id``, ``start``, ``ids``), ``ids`` as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before. Unknown and null keys give no row.
    The driver holds one small row per shard.
    """
    table = shards.orderBy(F.col("first_key").asc_nulls_first()).toPandas()
    names = table["name"].tolist()
    before = (table["n_ids"].cumsum() - table["n_ids"]).to_numpy(np.int64)
    lows = table["first_key"].fillna(np.iinfo(np.int64).min).to_numpy(np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(lows, batch["doc_id"].to_numpy(zero_copy_only=False), "right") - 1
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(at, pa.int64())], ["doc_id", "shard"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, reader = None, None
        for batch in batches:
            rows = {"doc_id": [], "start": [], "ids": []}
            wanted, places = batch["doc_id"].to_numpy(), batch["shard"].to_numpy()
            for shard in np.unique(places[places >= 0]):
                if shard != now:
                    now, reader = shard, ShardReader(uri, names[shard], dtype)
                own = wanted[places == shard]
                for key, slot in zip(own.tolist(), reader.find(own).tolist(), strict=True):
                    if slot >= 0:
                        start, ids = reader.read(slot)
                        rows["doc_id"].append(key)
                        rows["start"].append(int(before[shard]) + start)
                        rows["ids"].append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]))

    wanted = keys.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"))
    placed = wanted.mapInArrow(place, "doc_id long, shard long").repartition(max(1, len(names)), "shard").sortWithinPartitions("shard", "doc_id")
    return placed.mapInArrow(look_up, "doc_id long, start long, ids binary")


def token_file_entries(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files, then look every document up in them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = f.read()
    docs = documents(spark, tables_dir)
    uri = fresh_dir(spark, "token-files")
    shards = write_token_files(docs, tokenizer, uri, end_id=1)
    return read_token_files(docs.select("doc_id").distinct(), shards, uri).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
