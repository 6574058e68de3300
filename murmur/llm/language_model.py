"""Language-model scores from a hierarchical Pitman-Yor process.

A word is drawn in the restaurant of the word before it, so there are as many restaurants
as the corpus has words. Restaurants of words that end in the same two characters share a
parent, parents with the same last character share one too, and these share the root,
whose dishes come from a uniform distribution over all known words and one unknown.
Customers are tokens; each table of a restaurant is a customer of its parent.

Seating is sampled by Gibbs sweeps in blocks: in turn, all customers of one word leave one
restaurant and sit down again one by one, each at a new or an old table, given how
everyone else sits. Probabilities are averaged over the last sweeps.

Each word is seated in one task, from counts, so a frequent word costs no more than the
number of different words before it:

1. tasks turn documents into blocks, and count each block's pairs of a word and the word before;
2. buckets of pairs add up the counts of all blocks; the pairs of frequent words are dealt
   over all buckets;
3. buckets of words seat the customers and tell those and the tables of each restaurant they use;
4. these are summed over all buckets, by restaurant, and sent back;
5. after some rounds of this, the probabilities return by way of the pairs' buckets to where
   it is kept which documents of a block use them, and are added up by document.

Words are told apart by 64-bit hashes, and as contexts by 36 bits and their last two
characters. A null text is empty and consists of an end token; repeated rows count as often
as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import documents, row_folds, send_small_batches
from murmur.session import ship_package

#: Characters fall into this many classes, so there are as many restaurants below the root,
#: and the square of it below these.
LETTERS = 64
#: A context is its last two characters' classes, and below them this many bits of its hash.
HASH_BITS = 36
#: The end token's hash, and the context at the start of a text.
END_WORD, START_CONTEXT = 1, 0
#: Restaurants are numbered by context; those of each level above start at a multiple of this.
LEVEL = 1 << 50
#: A word that occurs this often in a block is dealt over all buckets.
FREQUENT = 256


@dataclass(frozen=True)
class Model:
    """Parameters of the restaurants and the sampler; ``bucket_chars`` sizes the tasks."""

    discount: float = 0.75
    strength: float = 1.0
    burn_in: int = 2
    samples: int = 4
    seed: int = 11
    bucket_chars: int = 16_000_000


PAIRS = "words binary, repeats binary, contexts binary, customers binary"
BLOCKS = f"block string, bucket int, {PAIRS}, uses binary, docs binary, doc_ids array<long>"
COUNTS = f"part int, bucket int, {PAIRS}"
SHARES = "part int, bucket int, names binary, customers binary, tables binary"
CHANCES = "part int, bucket int, seen binary, scores binary, tokens long, types long"
ANSWERS = "home int, block string, bucket int, seen binary, scores binary, tokens long, types long"
NO_ANSWERS = pa.schema(
    [("home", pa.int32()), ("block", pa.string()), ("bucket", pa.int32()), ("seen", pa.binary()), ("scores", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64())]
).empty_table()
SCORES = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_tokens", "n_known", "train_tokens")] + [(name, pa.float64()) for name in ("base_score", "score")])
#: Scores of pairs travel as whole numbers of this part of a power of ten.
SCORE_STEP = 0.001


def _describe(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash, and the context that it is for the next word."""
    hashes = hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    ends = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    classes = [ord(end[-1]) % LETTERS * LETTERS + (ord(end[-2]) % LETTERS if len(end) > 1 else 0) for end in ends.dictionary.to_pylist()]
    letters = np.array(classes, np.uint64)[ends.indices.to_numpy()]
    return hashes | np.uint64(2), letters << np.uint64(HASH_BITS) | hashes >> np.uint64(64 - HASH_BITS)


def _pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all first bytes first: high bytes are mostly zero."""
    from zstandard import ZstdCompressor

    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    from zstandard import ZstdDecompressor

    planes = np.frombuffer(ZstdDecompressor().decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before."""
    new = np.zeros(columns[0].size, bool)
    new[:1] = True
    for values in columns:
        new[1:] |= values[1:] != values[:-1]
    return new


def _lengths(starts: np.ndarray, size: int) -> np.ndarray:
    return np.diff(np.append(starts, size)).astype(np.uint32)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def _home(block: str, buckets: int) -> int:
    """The bucket, below zero, that holds which documents use a block's pairs."""
    return -1 - zlib.crc32(block.encode()) % buckets


def _pack_pairs(edges: np.ndarray, words: np.ndarray, contexts: np.ndarray, customers: np.ndarray) -> dict[str, list]:
    """Pairs as one row per part between ``edges``; a word's pairs are neighbours and share its hash."""
    out = {name: [] for name in ("words", "repeats", "contexts", "customers")}
    for first, last in zip(edges, np.append(edges, words.size)[1:], strict=True):
        runs = np.flatnonzero(_firsts(words[first:last]))
        parts = words[first:last][runs], _lengths(runs, last - first), contexts[first:last], customers[first:last]
        for column, values in zip(out.values(), parts, strict=True):
            column.append(_pack(values))
    return out


def _block(batch: pa.RecordBatch, buckets: int, name: str) -> pa.RecordBatch:
    """One row per bucket with the pairs of a batch of documents, and one that says which documents use them."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch["text"], "")))
    flat = split.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))[real]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    known = np.column_stack([np.append(x, np.uint64(end)) for x, end in zip(_describe(coded.dictionary), (END_WORD, START_CONTEXT), strict=True)])
    # Every document's words and then its end, which is also what comes before the next one.
    sizes = np.bincount(owner, minlength=len(split)) + 1
    end = len(known) - 1
    codes = np.full(sizes.sum(), end, np.int64)
    codes[np.arange(owner.size) + owner] = coded.indices.to_numpy()
    before = np.append(end, codes[:-1])

    bucket = _bucket(known[:, 0], buckets)[codes]
    frequent = np.flatnonzero((np.bincount(codes) >= FREQUENT)[codes])
    mixed = known[before[frequent], 1] * np.uint64(0x9E3779B97F4A7C15)  # an odd number spreads the bits
    bucket[frequent] = _bucket(known[codes[frequent], 0] ^ mixed, buckets)
    # One sort puts buckets, their words and each word's pairs side by side.
    pairs = (bucket * len(known) + codes) * len(known) + before
    by_pair = np.argsort(pairs, kind="stable")
    starts = np.flatnonzero(_firsts(pairs[by_pair]))
    train, docs = (np.repeat(x, sizes)[by_pair] for x in (batch["train"].to_numpy(zero_copy_only=False), np.arange(len(split), dtype=np.uint32)))
    customers = np.add.reduceat(train.astype(np.int64), starts)
    first = by_pair[starts]
    word, before, bucket = codes[first], before[first], bucket[first]

    edges = np.flatnonzero(_firsts(bucket))
    packed = _pack_pairs(edges, known[word, 0], known[before, 1], customers)
    none = [None] * edges.size
    return pa.RecordBatch.from_pydict(
        {
            "block": [name] * (edges.size + 1),
            "bucket": pa.array([*bucket[edges].tolist(), _home(name, buckets)], pa.int32()),
            **{column: pa.array([*values, None], pa.binary()) for column, values in packed.items()},
            "uses": pa.array([*none, _pack(_lengths(starts, pairs.size))], pa.binary()),
            "docs": pa.array([*none, _pack(docs)], pa.binary()),
            "doc_ids": pa.array([*none, batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
        }
    )


def _seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after the customers of each dish sit down one by one.

    ``opening`` weighs a new table against the customers already seated. The first
    customers sit down singly, later ones in groups of an eighth of those seated.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order], opening[order]
    tables, seated = (left > 0).astype(np.int64), 1
    while (active := int(np.searchsorted(-left, -seated))) > 0:
        group = np.minimum(max(1, seated // 8), left[:active] - seated)
        new = weight[:active] / (weight[:active] + seated - discount * tables[:active])
        tables[:active] += rng.binomial(group, np.clip(new, 0, 1))
        seated += max(1, seated // 8)
    out = np.empty_like(tables)
    out[order] = tables
    return out


def _split(rows: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [_unpack(packed.as_py(), kind) for packed in rows[name]]


def _joined(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *_split(rows, name, kind)])


def _add_up_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and customers of each different pair, by word; and which of them each pair of ``rows`` is."""
    words = np.repeat(_joined(rows, "words", np.uint64), _joined(rows, "repeats", np.uint32))
    contexts, customers = _joined(rows, "contexts", np.uint64), _joined(rows, "customers", np.int64)
    order = np.argsort(contexts)
    order = order[np.argsort(words[order], kind="stable")]
    words, contexts = words[order], contexts[order]
    new = _firsts(words, contexts)
    at = np.empty(order.size, np.int64)
    at[order] = np.cumsum(new) - 1
    words, contexts = words[new], contexts[new]
    return words, contexts, np.bincount(at, weights=customers, minlength=words.size).astype(np.int64), at


def _by_part(parts: np.ndarray, buckets: int) -> np.ndarray:
    """The order of rows by part, keeping that within each; short integers are sorted fastest."""
    return np.argsort(parts.astype(np.min_scalar_type(buckets)), kind="stable")


def _by_word_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of pairs by their words' buckets, where each bucket starts there, and its number."""
    bucket = _bucket(words, buckets)
    order = _by_part(bucket, buckets)
    edges = np.flatnonzero(_firsts(bucket[order]))
    return order, edges, bucket[order][edges]


class Restaurants:
    """All customers of some words, in every restaurant from the words before up to the root.

    A dish is a word in a restaurant. ``up`` leads from the dishes of each level to those of
    the next, and ``at`` to their restaurants among ``names``.
    """

    def __init__(self, rows: pa.Table, buckets: int):
        words, contexts, self.customers, self.dish = _add_up_pairs(rows)
        contexts = contexts.astype(np.int64)

        self.up, names, self.word = [], [contexts], np.arange(words.size)
        for level, bits in enumerate((HASH_BITS, HASH_BITS + 6, HASH_BITS + 12), 1):
            above = contexts >> bits
            new = _firsts(words, above)
            self.up.append(np.cumsum(new) - 1)
            self.word = self.up[-1][self.word]
            words, contexts = words[new], contexts[new]
            names.append(above[new] + level * LEVEL)
        self.of_word = np.bincount(self.word, weights=self.customers, minlength=words.size).astype(np.int64)
        # The last name stands for the whole corpus: its tokens and its known words.
        found, at = np.unique(np.concatenate([*names, [4 * LEVEL]]), return_inverse=True)
        order = _by_part(found % buckets, buckets)
        place = np.empty(order.size, np.int64)
        place[order] = np.arange(order.size)
        self.names, self.parts = found[order], found[order] % buckets
        *self.at, self.corpus = np.split(place[at], np.cumsum([n.size for n in names]))

    def seat(self, model: Model, totals: np.ndarray | None = None, chances: list | None = None, rng=None) -> list:
        """Customers and tables of each dish, by level; at first, a dish has one table."""
        seated, guests = [], self.customers
        for level, at in enumerate(self.at):
            if totals is None or chances is None:
                tables = (guests > 0).astype(np.int64)
            else:
                parent = chances[level + 1]
                parent = parent[self.up[level]] if level < len(self.up) else np.full(guests.size, parent)
                opening = (model.strength + model.discount * totals[1, at]) * parent
                tables = _seat(guests, opening, model.discount, rng)
            seated.append((guests, tables))
            if level < len(self.up):
                guests = np.bincount(self.up[level], weights=tables, minlength=self.at[level + 1].size).astype(np.int64)
        return seated

    def chances(self, model: Model, totals: np.ndarray, seated: list) -> list:
        """Each dish's probability, by level, and last that of any word before anyone sits."""
        d, s = model.discount, model.strength
        found = [1 / (totals[1, self.corpus[0]] + 1)]
        for level in reversed(range(len(self.at))):
            (guests, tables), at = seated[level], self.at[level]
            parent = found[0][self.up[level]] if level < len(self.up) else found[0]
            found.insert(0, (guests - d * tables + (s + d * totals[1, at]) * parent) / (s + totals[0, at]))
        return found

    def sweeps(self, model: Model, totals: np.ndarray, count: int, rng) -> Iterator[tuple[list, list]]:
        """Seat everyone ``count`` times, given the customers and tables of all restaurants."""
        chances = self.chances(model, totals, self.seat(model))
        for _ in range(count):
            seated = self.seat(model, totals, chances, rng)
            chances = self.chances(model, totals, seated)
            yield seated, chances

    def shares(self, bucket: int, seated: list) -> pa.Table:
        """What these words add to the customers and tables of each restaurant."""
        sums = np.zeros((2, self.names.size), np.int64)
        for at, dishes in zip(self.at, seated, strict=True):
            for total, values in zip(sums, dishes, strict=True):
                total += np.bincount(at, weights=values, minlength=total.size).astype(np.int64)
        sums[:, self.corpus[0]] = self.of_word.sum(), (self.of_word > 0).sum()
        edges = np.flatnonzero(_firsts(self.parts))
        columns = [[_pack(x) for x in np.split(values, edges[1:])] for values in (self.names, *sums)]
        return pa.table([pa.array(self.parts[edges], pa.int32()), pa.array([bucket] * edges.size, pa.int32()), *columns], names=["part", "bucket", "names", "customers", "tables"])


def _sum_shares(rows: pa.Table) -> pa.Table:
    """Each bucket's restaurants with the sums over all buckets."""
    names = _split(rows, "names", np.int64)
    _, at = np.unique(np.concatenate(names), return_inverse=True)
    ends = np.cumsum([n.size for n in names])[:-1]
    out = {"part": rows["part"], "bucket": rows["bucket"]}
    for column in ("customers", "tables"):
        sums = np.bincount(at, weights=_joined(rows, column, np.int64)).astype(np.int64)
        out[column] = pa.array([_pack(x) for x in np.split(sums[at], ends)], pa.binary())
    return pa.table(out)


def _totals(rows: pa.Table) -> np.ndarray:
    rows = rows.sort_by("part")
    return np.stack([_joined(rows, column, np.int64) for column in ("customers", "tables")])


def score_documents(docs: DataFrame, model: Model = Model()) -> DataFrame:
    """Score (``doc_id``, ``text``, ``train``) rows; rows with ``train`` make up the model.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens whose word occurs in training),
    ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, both log10.
    """
    ship_package(docs.sparkSession)
    send_small_batches(docs.sparkSession, "8m")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("train", F.lit(False)).alias("train"))
    buckets = 1 + int(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // model.bucket_chars

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        return (_block(batch, buckets, f"{task}-{i}") for i, batch in enumerate(batches) if batch.num_rows)

    # The plan reuses the shuffled blocks, and every round the shuffled counts.
    made = rows.mapInArrow(blocks, BLOCKS).groupBy("bucket")

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """The pairs of one bucket, summed over all blocks, for the buckets of their words."""
        part = key[0].as_py()
        words, contexts, customers, _ = _add_up_pairs(rows if part >= 0 else rows.slice(0, 0))
        order, edges, bucket = _by_word_bucket(words, buckets)
        packed = _pack_pairs(edges, words[order], contexts[order], customers[order])
        columns = [pa.array(values, pa.binary()) for values in packed.values()]
        return pa.table([pa.array([part] * edges.size, pa.int32()), pa.array(bucket, pa.int32()), *columns], names=["part", "bucket", *packed])

    counted = made.applyInArrow(count, COUNTS).groupBy("bucket")

    def open_restaurants(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        part = Restaurants(rows, buckets)
        return part.shares(key[0].as_py(), part.seat(model))

    def seat_again(number: int):
        def seat(key: tuple[pa.Scalar, ...], rows: pa.Table, totals: pa.Table) -> pa.Table:
            bucket = key[0].as_py()
            part, rng = Restaurants(rows, buckets), np.random.default_rng([model.seed, bucket, number])
            *_, (seated, _) = part.sweeps(model, _totals(totals), 2, rng)
            return part.shares(bucket, seated)

        return seat

    def chances(key: tuple[pa.Scalar, ...], rows: pa.Table, totals: pa.Table) -> pa.Table:
        """For each pair that was asked for, in the same order, its word's count and its score."""
        part, rng, sums = Restaurants(rows, buckets), np.random.default_rng([model.seed, key[0].as_py()]), _totals(totals)
        mean = np.zeros(part.customers.size)
        for sweep, (_, found) in enumerate(part.sweeps(model, sums, model.burn_in + model.samples, rng)):
            if sweep >= model.burn_in:
                mean += found[0] / model.samples
        ends = np.cumsum([x.size for x in _split(rows, "contexts", np.uint64)])[:-1]
        seen, scores = (
            pa.array([_pack(x) for x in np.split(values[part.dish], ends)], pa.binary())
            for values in (part.of_word[part.word], np.rint(np.log10(mean) / SCORE_STEP).astype(np.int16))
        )
        tokens, types = (np.full(rows.num_rows, x) for x in sums[:, part.corpus[0]])
        return pa.table({"part": rows["part"], "bucket": rows["bucket"], "seen": seen, "scores": scores, "tokens": tokens, "types": types})

    def answer(key: tuple[pa.Scalar, ...], rows: pa.Table, found: pa.Table) -> pa.Table:
        """Each block's pairs with what was found out about them, for the block's home."""
        if key[0].as_py() < 0:
            return NO_ANSWERS
        words, _, _, at = _add_up_pairs(rows)
        order, _, _ = _by_word_bucket(words, buckets)
        found, ends = found.sort_by("bucket"), np.cumsum([x.size for x in _split(rows, "contexts", np.uint64)])[:-1]
        values = {"home": pa.array([_home(name.as_py(), buckets) for name in rows["block"]], pa.int32()), "block": rows["block"], "bucket": rows["bucket"]}
        for name, kind in (("seen", np.int64), ("scores", np.int16)):
            of_pair = np.empty(words.size, kind)
            of_pair[order] = _joined(found, name, kind)
            values[name] = pa.array([_pack(x) for x in np.split(of_pair[at], ends)], pa.binary())
        return pa.table(values | {name: pa.array([found[name][0].as_py()] * rows.num_rows, pa.int64()) for name in ("tokens", "types")})

    def summed(shares: DataFrame):
        return shares.groupBy("part").applyInArrow(_sum_shares, "part int, bucket int, customers binary, tables binary").groupBy("bucket")

    totals = summed(counted.applyInArrow(open_restaurants, SHARES))
    for number in range(1, model.burn_in + 1):
        totals = summed(counted.cogroup(totals).applyInArrow(seat_again(number), SHARES))
    found = counted.cogroup(totals).applyInArrow(chances, CHANCES)
    answers = made.cogroup(found.groupBy("part")).applyInArrow(answer, ANSWERS)

    def add_up(block: dict, found: pa.Table) -> pa.Table:
        """The scores of one block's documents."""
        found, size = found.sort_by("bucket"), len(block["doc_ids"])
        uses, docs = _unpack(block["uses"], np.uint32), _unpack(block["docs"], np.uint32)
        seen, tokens, types = _joined(found, "seen", np.int64), found["tokens"][0].as_py(), found["types"][0].as_py()

        def total(of_pair: np.ndarray) -> np.ndarray:
            return np.bincount(docs, weights=np.repeat(of_pair, uses), minlength=size)

        values = (
            block["doc_ids"],
            np.bincount(docs, minlength=size),
            total(seen > 0).astype(np.int64),
            np.full(size, tokens),
            total(np.log10((seen + 1) / (tokens + types + 1))),
            total(_joined(found, "scores", np.int16)) * SCORE_STEP,
        )
        return pa.table([pa.array(x, field.type) for x, field in zip(values, SCORES, strict=True)], schema=SCORES)

    def add_up_all(key: tuple[pa.Scalar, ...], rows: pa.Table, found: pa.Table) -> pa.Table:
        blocks = rows.select(["block", "uses", "docs", "doc_ids"]).to_pylist() if key[0].as_py() < 0 else []
        return pa.concat_tables([SCORES.empty_table(), *(add_up(b, found.filter(pc.equal(found["block"], b["block"]))) for b in blocks)])

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return made.cogroup(answers.groupBy("home")).applyInArrow(add_up_all, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model of six of seven folds; the seventh is held out."""
    held_out = row_folds("doc_id", 7) == 2
    docs = documents(spark, tables_dir).select("doc_id", "text", (~held_out).alias("train"))
    scored = score_documents(docs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
