"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Phrases are counted in three passes over the texts: single words, pairs of frequent words,
and longer phrases all of whose pairs are frequent. No phrase is more frequent than a part of
it, so nothing frequent is missed. Tasks learn which words and pairs are frequent from a
bitmap of fixed size. It may let an infrequent one pass, which costs time only, as every
phrase is held against the limit by its exact count.

Each task counts phrases in a HAT-trie: inner nodes branch by word number, leaves are hash
tables that burst into an inner node when they grow too large. A trie that outgrows its
memory writes its largest subtrees out as sorted runs of (phrase, count). The runs of all
tasks are dealt out by ranges of phrases, so that each range holds the subtrees of some
prefixes (a frequent prefix is spread over several ranges), and are added up there.

A null text is empty and a null language is ``und``. Repeated rows all count. Languages are
counted apart. An empty table gives no phrases.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.common import documents, send_small_batches, stored
from murmur.session import ship_package

#: Bits of the map of frequent words and pairs (16 MB).
MAP_BITS = 1 << 27
#: Rows that a table may hold before it bursts, and a task's tries before they write subtrees out.
BURST, TRIE_ROWS = 50_000, 2_000_000
COUNTS = "lang string, phrase string, size int, n long"
#: Stands between pieces of text; it cannot be part of a word.
BREAK = "."


def mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """64 well-mixed bits of two 64-bit numbers; the order of the two matters."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_hashes(langs: np.ndarray | np.uint64, words: pa.Array) -> np.ndarray:
    """A hash of each word (none is empty) and the language number beside it."""
    if not len(words):
        return np.empty(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2], np.uint8)[ends[0] : ends[-1]].astype(np.uint64)
    place = np.arange(letters.size) - np.repeat(ends[:-1] - ends[0], np.diff(ends))
    weights = np.cumprod(np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
    return mixed(np.add.reduceat((letters + np.uint64(1)) * weights[place], ends[:-1] - ends[0]), langs)


def lang_number(lang: str) -> int:
    return zlib.crc32(lang.encode())


def added_up(counted: list[np.ndarray]) -> np.ndarray:
    """Rows of word numbers and a count, with the counts of equal phrases added up by a hash table."""
    rows = np.concatenate(counted)
    names = [str(i) for i in range(rows.shape[1])]
    table = pa.table([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=names)
    sums = table.group_by(names[:-1], use_threads=False).aggregate([(names[-1], "sum")])
    return np.column_stack([sums[n].to_numpy() for n in (*names[:-1], f"{names[-1]}_sum")])


class HatTrie:
    """Counts of phrases: rows of word numbers (from 1, filled up with 0) and a count at the end.

    A node is a table of phrases until it outgrows ``burst`` rows; then it branches by the
    next word. Rows that were added wait until they outnumber the table before they are
    added up.
    """

    def __init__(self, burst: int = BURST, depth: int = 0):
        self.burst, self.depth = burst, depth
        self.below: dict[int, HatTrie] = {}
        self.table: list[np.ndarray] = []
        self.rows = self.settled = 0

    def add(self, counted: np.ndarray) -> None:
        if not self.below:
            self.table.append(counted)
            self.rows += len(counted)
            if self.rows <= self.burst + self.settled:
                return
            counted = added_up(self.table)
            self.table, self.rows, self.settled = [counted], len(counted), len(counted)
            if self.rows <= self.burst or self.depth == counted.shape[1] - 1:
                return
            self.table = []
        counted = counted[np.argsort(counted[:, self.depth], kind="stable")]
        words, starts = np.unique(counted[:, self.depth], return_index=True)
        for word, part in zip(words.tolist(), np.split(counted, starts[1:]), strict=True):
            if word not in self.below:
                self.below[word] = HatTrie(self.burst, self.depth + 1)
            self.below[word].add(part)

    def size(self) -> int:
        return sum(t.size() for t in self.below.values()) if self.below else self.rows

    def _held(self) -> list[np.ndarray]:
        return [rows for t in self.below.values() for rows in t._held()] if self.below else self.table

    def take_largest(self, keep: int) -> np.ndarray:
        """Remove the largest subtrees until at most ``keep`` rows are left, and return what they held."""
        if not self.below:
            out, self.table, self.rows, self.settled = self.table, [], 0, 0
            return added_up(out)
        left, out = self.size(), []
        for word, subtree in sorted(self.below.items(), key=lambda item: -item[1].size()):
            if left <= keep:
                break
            left -= subtree.size()
            out += self.below.pop(word)._held()
        if not self.below:
            self.rows = self.settled = 0
        return added_up(out)


def split_words(texts: pa.Array) -> pa.DictionaryArray:
    """The lower-cased words of all texts one after another, with ``BREAK`` between pieces."""
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts), "", "\n")
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(ended, r"[.,;:!?\n-\r]+", f" {BREAK} ")).flatten()
    return words.filter(pc.not_equal(words, "")).dictionary_encode()


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.DictionaryArray]]:
    for lang in pc.unique(batch["lang"]).to_pylist():
        yield lang, split_words(batch["text"].filter(pc.equal(batch["lang"], lang)))


def count_words(texts: DataFrame) -> DataFrame:
    """(``lang``, ``phrase``, ``size``, ``n``) of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _by_language(batch):
                names = words.dictionary
                counts = np.bincount(words.indices.to_numpy(), minlength=len(names))
                found = pa.RecordBatch.from_arrays([names, pa.array(counts, pa.int64())], ["phrase", "n"])
                found = found.filter(pc.not_equal(names, BREAK))
                langs = pa.array([lang] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([langs, *found.columns], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.lit(1).alias("size"), F.sum("n").alias("n"))


class FrequentMap:
    """A bitmap that holds a bit for every frequent word or pair."""

    def __init__(self, phrases: DataFrame, size: int):
        """``phrases``: (``lang``, ``phrase``) of ``size`` words, one or two."""

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs = np.array([lang_number(lang) for lang in batch["lang"].to_pylist()], np.uint64)
                words = pc.split_pattern(batch["phrase"], " ")
                hashes = word_hashes(langs, pc.list_element(words, 0))
                if size == 2:
                    hashes = mixed(hashes, word_hashes(langs, pc.list_element(words, 1)))
                at = (hashes % np.uint64(MAP_BITS)).astype(np.int64) + 1
                yield pa.RecordBatch.from_arrays([pa.array(at)], ["at"])

        parts = (
            phrases.select("lang", "phrase")
            .mapInArrow(places, "at long")
            .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
        )
        bits = np.zeros(MAP_BITS // 8, np.uint8)
        # The size of the map bounds what reaches the driver. Buckets and positions count from one.
        for bucket, part in parts.collect():
            bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
        self.shared = phrases.sparkSession.sparkContext.broadcast(bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes % np.uint64(MAP_BITS)
        return (self.shared.value[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def phrases_in(codes: np.ndarray, linked: np.ndarray, sizes: range) -> Iterator[np.ndarray]:
    """The distinct phrases of each of ``sizes`` and their counts, as ``HatTrie`` takes them.

    ``linked[i]`` tells whether words ``i`` and ``i + 1`` may stand in one phrase.
    """
    at = np.arange(codes.size)
    node = codes  # number of the phrase so far that starts at each position in ``at``
    for size in range(2, sizes.stop):
        go_on = at + size - 2 < linked.size
        go_on[go_on] = linked[at[go_on] + size - 2]
        at, node = at[go_on], node[go_on]
        found = pa.array(node << 32 | codes[at + size - 1]).dictionary_encode()
        node = found.indices.to_numpy().astype(np.int64)
        if size in sizes and at.size:
            some = np.empty(len(found.dictionary), np.int64)
            some[node] = at
            counted = np.zeros((some.size, sizes.stop), np.int64)
            counted[:, :size] = codes[some[:, None] + np.arange(size)]
            counted[:, -1] = np.bincount(node)
            yield counted


def sorted_run(lang: str, names: list[str], counted: np.ndarray) -> pa.RecordBatch:
    """Counted phrases with their words written out, in the order of their words."""
    words, phrases = pa.array(names, pa.string()), counted[:, :-1]
    rank = np.zeros(len(names) + 1, np.int64)
    rank[pc.sort_indices(words).to_numpy() + 1] = np.arange(len(names)) + 1
    order = np.lexsort([rank[column] for column in phrases.T[::-1]])
    phrases = phrases[order]
    spelled = [words.take(pa.array(column - 1, mask=column == 0)) for column in phrases.T]
    columns = [
        pa.array([lang], pa.string()).take(pa.array(np.zeros(len(order), np.int64))),
        pc.binary_join_element_wise(*spelled, " ", null_handling="skip"),
        pa.array((phrases > 0).sum(axis=1), pa.int32()),
        pa.array(counted[order, -1]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])


def count_phrases(
    texts: DataFrame, sizes: range, trie_rows: int, words: FrequentMap, pairs: FrequentMap | None = None
) -> DataFrame:
    """(``lang``, ``phrase``, ``size``, ``n``) of the phrases made of frequent words and pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, HatTrie] = defaultdict(HatTrie)
        numbers: dict[str, dict[str, int]] = defaultdict(dict)
        for batch in batches:
            for lang, split in _by_language(batch):
                hashes = word_hashes(np.uint64(lang_number(lang)), split.dictionary)
                known = words.has(hashes) & pc.not_equal(split.dictionary, BREAK).to_numpy(zero_copy_only=False)
                number, codes = numbers[lang], split.indices.to_numpy()
                task_codes = np.zeros(len(known), np.int64)
                some = split.dictionary.filter(pa.array(known)).to_pylist()
                task_codes[known] = [number.setdefault(w, len(number) + 1) for w in some]
                linked = known[codes[:-1]] & known[codes[1:]]
                if pairs:
                    at = np.nonzero(linked)[0]
                    linked[at] = pairs.has(mixed(hashes[codes[at]], hashes[codes[at + 1]]))
                for counted in phrases_in(task_codes[codes], linked, sizes):
                    tries[lang].add(counted)
            held = {lang: trie.size() for lang, trie in tries.items()}
            while sum(held.values()) > trie_rows:
                lang = max(held, key=held.get)
                yield sorted_run(lang, list(numbers[lang]), tries[lang].take_largest(held[lang] // 4))
                held[lang] = tries[lang].size()
        for lang, trie in tries.items():
            if trie.size():
                yield sorted_run(lang, list(numbers[lang]), trie.take_largest(0))

    runs = stored(texts.mapInArrow(count, COUNTS), "phrase-runs")
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int, least: int, trie_rows: int = TRIE_ROWS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times, and the number of words by language."""
    ship_package(docs.sparkSession)
    send_small_batches(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    every_word = stored(count_words(texts), "word-counts")
    often = F.col("n") >= least
    words = every_word.where(often)
    word_map = FrequentMap(words, 1)
    pairs = stored(count_phrases(texts, range(2, 3), trie_rows, word_map).where(often), "frequent-pairs")
    found = words.unionByName(pairs)
    if longest > 2:
        longer = count_phrases(texts, range(3, longest + 1), trie_rows, word_map, FrequentMap(pairs, 2))
        found = found.unionByName(longer.where(often))
    return stored(found, "frequent-phrases"), every_word.groupBy("lang").agg(F.sum("n").alias("words"))


def collocations(
    docs: DataFrame,
    longest: int = 5,
    least: int = 100,
    scale: int = 1000,
    absorb_percent: int = 100,
    trie_rows: int = TRIE_ROWS,
) -> DataFrame:
    """Score the frequent phrases of two words or more.

    A phrase is cut in two where its parts explain it best: the score is the lowest
    ``floor(scale * a * n / (l * r))`` over all cuts, for ``a`` occurrences of the phrase,
    ``l`` and ``r`` of its parts and ``n`` words of the language. A phrase goes when a longer
    one that contains it has at least ``absorb_percent`` percent of its occurrences.
    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counts, totals = frequent_phrases(docs, longest, least, trie_rows)
    words = F.split("phrase", " ")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    # A phrase inside a longer one is also inside one that is longer by a single word.
    inner = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    around = (
        candidates.where("size > 2")
        .select("lang", inner.alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    left = candidates.join(around, ["lang", "phrase"], "left")
    left = left.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorb_percent))
    cuts = left.select("lang", "phrase", "a", F.col("size"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size")).alias("tail")
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    parted = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    exact = "decimal(19,0)"
    above = F.col("a").cast(exact) * F.col("words").cast(exact)
    below = F.col("l").cast(exact) * F.col("r").cast(exact)
    scored = parted.withColumn("above", above).withColumn("below", below).withColumn("score", F.expr(f"{scale} * above div below"))
    best = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("best")
    chosen = scored.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(best)
    return chosen.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best-scoring phrases of two to five words of each language, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(documents(spark, tables_dir)).withColumn("rank", F.row_number().over(order))
    return ranked.where("rank <= 2000").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
