"""Near-duplicates by SimHash, found with vantage-point trees.

A text's fingerprint has a 64-bit majority vote over the hashes of its word shingles.
Fingerprints link when they differ in few bits, and linked texts form components.

The distinct fingerprints are searched as a vantage-point tree. Each node has a vantage
fingerprint and a distance that splits its members into a near and a far half. By the
triangle inequality two fingerprints within ``max_bits`` have distances to the vantage
within ``max_bits``, so only members close to the split need to look into the other
half. The upper levels deal the fingerprints to shards, with copies of those near a
boundary for the far side; each shard goes on splitting in memory and compares what is
left in small leaves. Every close pair meets in exactly one leaf.

A shard reports no pairs but a spanning forest of them, at most one link per member, and
iterated joins merge the forests into components.

A null text is empty and has fingerprint zero, which links like any other; a text with
fewer words than a shingle is one shingle. Rows repeated or with null ids belong to the
component of their text; a component's id is its smallest ``doc_id``, null if none has one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import attach_groups, documents, free_name, send_small_batches, stored
from murmur.session import ship_package

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The majority bits of the XXH64 hashes of all shingles, as an unsigned number."""
    from xxhash import xxh64_intdigest

    words = _WORDS.findall(text.translate(_TO_LOWER) if not text.isascii() else text.lower())
    if not words:
        return 0
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = [" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-hashes.size // 65_536)):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > hashes.size, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, names: tuple[str, ...] = ()) -> DataFrame:
    """(``doc_id``, ``fp``) of every row and the text columns ``names``; ``fp`` holds the 64 bits as a signed number."""
    ship_package(docs.sparkSession)
    send_small_batches(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py() or "", shingle_words) for t in batch["text"]]
            signed = np.array(bits, np.uint64).view(np.int64)
            columns = [batch["doc_id"], pa.array(signed), *[batch[name] for name in names]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fp", *names])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *names)
    return rows.mapInArrow(compute, ", ".join(["doc_id long", "fp long", *[f"`{name}` string" for name in names]]))


def _distances(fps: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(fps ^ vantage)


def _sides(distance, split: int, max_bits: int, home):
    """Which halves a fingerprint enters: its own, and as a visitor any other within reach.

    A pair whose members live in different halves would meet in both; members of the far
    half therefore do not visit the near one. Visitors enter every half within reach.
    Returns (lives near, lives far, visits near, visits far).
    """
    near = distance <= split
    visits_near = ~home & (distance <= split + max_bits)
    visits_far = (distance > split - max_bits) & (~home | near)
    return home & near, home & ~near, visits_near, visits_far


class ShardTree:
    """The upper levels of a vantage-point tree: ``2 ** depth`` shards.

    All nodes of a level share a vantage, drawn from a fixed seed, and split at the mean
    distance of 64 random bits. Vantages of different levels are independent, so shards
    come out about even.
    """

    def __init__(self, depth: int, max_bits: int):
        self.vantages = np.random.default_rng(7).integers(0, 2**64, depth, np.uint64)
        self.max_bits = max_bits

    def place(self, fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, shard, lives there) for each home and each visit."""
        shard, home = np.zeros(fps.size, np.int64), np.ones(fps.size, bool)
        for vantage in self.vantages:
            sides = _sides(_distances(fps, vantage), 31, self.max_bits, home)
            fps = np.concatenate([fps[s] for s in sides])
            shard = np.concatenate([shard[s] * 2 + far for s, far in zip(sides, (0, 1, 0, 1), strict=True)])
            home = np.concatenate([np.full(int(s.sum()), h) for s, h in zip(sides, (True, True, False, False), strict=True)])
        return fps, shard, home


def close_pairs(home: np.ndarray, visitors: np.ndarray, max_bits: int, leaf: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within ``max_bits`` among ``home``, and between ``home`` and ``visitors``."""
    if not home.size:
        return
    if home.size > leaf:
        distance = _distances(home, home[home.size // 2])
        split = int(np.median(distance))
        if split == distance.max():
            split -= 1
        if (distance <= split).any():
            at_home = _sides(distance, split, max_bits, np.ones(home.size, bool))
            away = _sides(_distances(visitors, home[home.size // 2]), split, max_bits, np.zeros(visitors.size, bool))
            for lives, visits in ((0, 2), (1, 3)):
                guests = np.concatenate([home[at_home[visits]], visitors[away[visits]]])
                yield from close_pairs(home[at_home[lives]], guests, max_bits, leaf)
            return
    everyone = np.concatenate([home, visitors])
    for first in range(0, home.size, leaf):
        part = home[first : first + leaf]
        a, b = np.nonzero(np.bitwise_count(part[:, None] ^ everyone[None, first:]) <= max_bits)
        later = b > a  # each pair once, none with itself
        yield part[a[later]], everyone[first + b[later]]


def _forest(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> dict[int, int]:
    """Each linked fingerprint with the root of its group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs:
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in parent}


def links(distinct: DataFrame, max_bits: int, shard_size: int = 20_000) -> DataFrame:
    """A spanning forest (``a``, ``b``) of the links between distinct fingerprints ``fp``."""
    depth = max(0, math.ceil(math.log2(max(1, distinct.count()) / shard_size)))
    tree = ShardTree(depth, max_bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps, shard, home = tree.place(batch["fp"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(fps.view(np.int64)), pa.array(shard), pa.array(home)], ["fp", "shard", "home"])

    def link(members: pa.Table) -> pa.Table:
        fps, home = members["fp"].to_numpy().view(np.uint64), members["home"].to_numpy()
        found = _forest(close_pairs(fps[home], fps[~home], max_bits))
        ends = np.array([(x, r) for x, r in found.items() if x != r], np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    placed = distinct.select("fp").mapInArrow(place, "fp long, shard long, home boolean")
    return placed.groupBy("shard").applyInArrow(link, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node with an edge; ``root`` is the smallest reachable.

    Each round links all neighbours of a node to the smallest one around it, first the
    larger neighbours, then the smaller ones, until only stars are left. Each round is
    stored, so no round depends on executors of an earlier one.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.select(a, b).where("a != b").distinct(), "links")
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("b", "m").where("b != m").union(least.select("a", "m")).toDF("a", "b").distinct()
        after = stored(small, "links")
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, names: tuple[str, ...] = ()) -> DataFrame:
    """(``doc_id``, ``fp``, ``component_id``) of every row, the ``root`` fingerprint of its component and the columns ``names``."""
    rows = stored(fingerprints(docs, shingle_words, names), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    stars = components(links(distinct, max_bits))
    groups = distinct.join(stars, distinct["fp"] == stars["node"], "left").select(
        "fp", "least", "n", F.coalesce("root", "fp").alias("root")
    )
    ids = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(groups.join(ids, "root").select("fp", "n", "component_id", "root"), "fingerprint-groups")
    return attach_groups(rows, groups, "fp", "n", "doc_id").select("doc_id", "fp", "component_id", "root", *names)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest ``doc_id`` of each component, with all its columns.

    Texts that share an id are told apart. Documents without a ``doc_id`` cannot be named by a
    component, and all stay.
    """
    key = free_name(docs, "_text_of_id")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = docs.withColumn(key, F.concat(F.sha2(text, 256), F.lit(":"), F.col("doc_id").cast("long").cast("string")))
    found = near_duplicates(marked, shingle_words, max_bits, (key,))
    keep = found.where("doc_id = component_id").groupBy("root").agg(F.min(key).alias(key)).select(key)
    kept = marked.join(keep, key, "left_semi").dropDuplicates([key])
    return kept.unionByName(marked.where(F.col(key).isNull())).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document: three-word shingles, two bits."""
    found = near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
