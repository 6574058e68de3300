"""Clustering, slack packing and phrase mining against brute force over rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import centroids, phrases, slack_packing

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def cluster_by_hand(vectors, clusters, rounds):
    """Clusters, distances and centroids of {id: whole components}."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middles = [list(vectors[i]) for i in order[:clusters]]
    for left in range(rounds, -1, -1):
        near = {}
        for i, v in vectors.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, m, strict=True)) for m in middles]
            near[i] = (distances.index(min(distances)), min(distances))
        for number in range(len(middles)) if left else ():
            own = [vectors[i] for i in vectors if near[i][0] == number]
            if own:
                middles[number] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return near, middles


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 7 - 3, 0.5) for _ in range(64)], "x") for i in range(300)]
    rows += [(i, rows[5][1], "x") for i in range(300, 320)]
    odd = [None, [], [1.0] * 63, [None] + [0.0] * 63, [float("nan")] * 64, [0.0] * 63 + [float("-inf")]]
    table = spark.createDataFrame(rows + [(400 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, cluster string")
    folder = str(tmp_path_factory.mktemp("tables"))
    table.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder, {i: [int(np.floor(np.float64(np.float32(x)) * 64)) for x in v] for i, v, _ in rows}


def test_clusters_match_brute_force(spark, embeddings):
    folder, vectors = embeddings
    near, middles = cluster_by_hand(vectors, 16, 3)
    inertia = collections.Counter()
    for number, distance in near.values():
        inertia[number] += distance
    names = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    want = {i: (c, d, inertia[c], sum(inertia.values()), names[c]) for i, (c, d) in near.items()}
    assert {r[0]: r[1:] for r in centroids.clustered_embeddings(spark, folder).collect()} == want


def test_clusters_of_few_missing_and_repeated_ids(spark):
    vectors = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (None, [9, 9])], "vec_id long, parts array<int>")
    state, middles = centroids.cluster_vectors(vectors, clusters=5, rounds=2)
    assert len(middles) == 3 and state.count() == 3 and {r.distance for r in state.collect()} == {0}
    state, middles = centroids.cluster_vectors(vectors.where("false"), clusters=5, rounds=2)
    assert len(middles) == 0 and state.count() == 0


def test_subset_sums_find_the_closest_filling():
    rng = random.Random(8)
    for _ in range(300):
        pool, lengths = slack_packing.Pool(64), [rng.randint(1, 63) for _ in range(rng.randint(1, 9))]
        for n in lengths:
            pool.add(slack_packing.Piece(0, 0, b"\0" * 4 * n, n))
        room = rng.randint(0, 63)
        reachable = {0}
        for n in lengths:
            reachable |= {s + n for s in reachable}
        chosen = pool.closest(room)
        assert sum(chosen) == max(s for s in reachable if s <= room)
        assert not collections.Counter(chosen) - collections.Counter(lengths)


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    rng = random.Random(11)
    words = ["the", "sea", "of", "green", "it's", "Über", "naïve", "x1", "日本", "\x85", "of the", "red. Sea", "a\nb", "end.\nNext", "a\n\n b", "a  b"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 400))), rng.choice(("en", "en", None))) for i in range(250)]
    rows += [(300, None, "en"), (301, "", None), (302, " \n\t ", "en"), (303, "one ", "en"), (304, "<|endoftext|> a \n", "de"), (305, "word " * 30_000, "en"), rows[0]]
    folder = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n", F.lit("x")).withColumn("phrase", F.lit("y"))
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


@needs_tokenizers
def test_packed_pieces_hold_every_token_once(spark, documents):
    from tokenizers import Tokenizer

    folder, rows = documents
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, slack_packing.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    pieces = slack_packing.packed_tokens(spark, folder).collect()
    parts = collections.defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, p.length, p.ids_crc32, p.doc_tokens))
    for doc_id, text, _ in dict.fromkeys(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        found, copies = sorted(parts[doc_id]), 2 if doc_id == 0 else 1
        assert sum(n for _, n, _, _ in found) == copies * len(ids)
        for start, length, crc, total in found:
            assert (zlib.crc32(ids[start : start + length].tobytes()), total) == (crc, len(ids))
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024 and end.bit_count() == 1  # no padding at all


@needs_tokenizers
def test_empty_tables_give_no_pieces(spark):
    with open(os.path.join(TOKENIZERS, slack_packing.TOKENIZER_FILE), encoding="utf-8") as f:
        assert slack_packing.pack_tokens(spark.createDataFrame([], "doc_id long, text string"), f.read(), 0).count() == 0


def collocations_by_hand(rows, longest, least):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = collections.Counter()
    for (lang, *p), a in candidates.items():
        for i in range(len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p):
                    inside[lang, *p[i:j]] = max(inside[lang, *p[i:j]], a)
    found = {}
    for (lang, *p), a in candidates.items():
        if inside[lang, *p] < a:
            cuts = [(counts[lang, *p[:k]], counts[lang, *p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[lang, " ".join(p)] = (a, left, right, totals[lang], score)
    return found


@pytest.mark.parametrize("trie_rows", [10**6, 30])
def test_collocations_match_brute_force(spark, documents, trie_rows):
    folder, rows = documents
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = phrases.collocations(docs, least=20, trie_rows=trie_rows).collect()
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == collocations_by_hand(rows, 5, 20)
    assert len(found) > 100
    assert phrases.collocations(docs.where("false")).count() == 0


def test_top_collocations_are_ranked(spark, documents):
    folder, rows = documents
    want = sorted((lang, -score, -a, phrase.encode()) for (lang, phrase), (a, _, _, _, score) in collocations_by_hand(rows, 5, 100).items())
    found = sorted((r.lang, r.rank, r.phrase.encode(), r.a, r.score) for r in phrases.top_collocations(spark, folder).collect())
    assert [(r[0], -r[4], -r[3], r[2]) for r in found] == want
    assert all(r[1] == 1 or r[1] == before[1] + 1 for before, r in zip(found, found[1:], strict=False))


def test_trie_bursts_and_gives_up_its_largest_subtrees():
    rng, want, trie = np.random.default_rng(1), collections.Counter(), phrases.HatTrie(burst=3)
    for _ in range(50):
        batch = np.unique(rng.integers(1, 5, (40, 3)), axis=0)
        batch[::3, 2] = 0  # phrases of two words
        trie.add(np.column_stack([batch, np.full(len(batch), 2)]))
        want.update({k: 2 * n for k, n in collections.Counter(map(tuple, batch.tolist())).items()})
    held = trie.size()
    first = trie.take_largest(held // 2)
    assert 0 < trie.size() <= held // 2
    found = [*first.tolist(), *trie.take_largest(0).tolist()]
    assert {tuple(p): n for *p, n in found} == want and len(found) == len(want) and trie.size() == 0
