"""The text operators against brute force, exact round trips and held-out scores.

All texts are made up for the tests.
"""

import collections
import hashlib
import io
import math
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import bpe, chat, exact_dedup, language_model, packing, quality, simhash, token_files, toxicity, warc
from murmur.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, digest string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_text(rng, words):
    return " ".join(rng.choice(("the", "sea", "of", "green", "time.", "Über", "naïve,", "x1", "日本")) + rng.choice(("", "ly", "s")) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, empty and long texts, copies, repeated rows, names that operators use."""
    rng = random.Random(5)
    texts = [some_text(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "two words", texts[0], texts[1].replace(" ", "  \n"), some_text(rng, 5000), "a\x1cb   c"]
    out = [(i, t, rng.choice(("en", "de", None)), rng.choice(("web", "web", "book", None)), "k", "d") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[4], "en", "web", None, None), (None, "unlike any other text here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_every_operator_takes_empty_tables(spark, docs):
    none = docs.where("false")
    assert exact_dedup.drop_copies(none, exact_dedup.DigestIndex(spark, fresh_dir(spark, "index"), 2)).columns == docs.columns
    assert quality.keep_good_documents(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
    assert packing.pack(none, packing.words_in("text")).count() == 0
    assert language_model.score_documents(none.withColumn("train", F.lit(True))).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_exact_groups_match_sql(spark, docs, rows):
    documents = spark.createDataFrame([r for r in dict.fromkeys(rows) if r[0] is not None], SCHEMA)
    found = exact_dedup.exact_groups(documents, exact_dedup.DigestIndex(spark, fresh_dir(spark, "index"), 2)).toPandas()
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    want = {r[0]: r[1:4] for r in con.sql(exact_dedup.EXACT_GROUPS_SQL).fetchall()}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.itertuples()} == want


def test_index_drops_texts_of_earlier_loads(spark, docs, rows):
    path = fresh_dir(spark, "index")
    kept = exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, path, 2)).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    assert sorted(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in kept) == sorted(set(plain))
    later = docs.withColumn("doc_id", F.col("doc_id") + 1000).where("doc_id is not null")
    assert exact_dedup.drop_copies(later, exact_dedup.DigestIndex(spark, path, 2)).count() == 0


def test_each_index_has_its_own_digests(spark, docs):
    here, there = (f"{fresh_dir(spark, name)}/index" for name in ("here", "there"))
    first = exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, here)).count()
    assert exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, there)).count() == first > 0
    # Also texts without an id count as known from then on.
    assert exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, there)).where("doc_id is null").count() == 0


def test_quality_counts_match_brute_force(docs):
    for row in quality.measure(docs).collect():
        words = WORD.findall(row.text or "")
        seen = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert m.n_dup_lines == len(lines) - len(set(lines))


def test_quality_limits_follow_their_group(spark):
    rng = random.Random(1)
    plain = [(i, " ".join(f"{rng.choice('abcdef')}{rng.random():.6f}" for _ in range(80)), "en", "web") for i in range(400)]
    noisy = [(1000, plain[0][1].replace(" ", "### "), "en", "web"), (1001, "too short", "en", "new")]
    kept = quality.keep_good_documents(spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == set(range(400))


def test_a_source_full_of_junk_does_not_raise_its_own_limit(spark):
    rng = random.Random(2)
    # Invented texts: one source consists of little but symbols, ten others have none.
    rows = [(i, " ".join(f"{rng.choice('abcdef')}{rng.random():.{4 + i % 3}f}" for _ in range(60)), "en", f"s{i % 10}") for i in range(3000)]
    rows += [(5000 + i, r[1].replace(" ", " ## "), "en", "junk") for i, r in enumerate(rows[:300])]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = {r.source: r.limits for r in quality.limits(measured, quality.Rules()).collect()}
    assert found["junk"].most_symbol_ratio < 0.2
    # The sketches, not the least distances, set the limits of word length.
    assert found["s1"].most_word_length - found["s1"].least_word_length > 2 * quality.Rules().slack[0] + 1
    assert {r.doc_id for r in quality.judge(measured, quality.Rules()).where("measures.kept").collect()} == set(range(3000))


@needs_tokenizers
def test_chunks_encode_like_whole_texts(docs):
    ranks = bpe.read_ranks(os.path.join(TOKENIZERS, bpe.RANKS_FILE))
    encoder, _ = bpe._vocabulary(ranks)
    docs = docs.withColumn("token_ids", F.lit("replaced"))
    long = docs.withColumn("text", F.when(F.col("doc_id") == 7, F.repeat(F.lit("endless"), 90)).otherwise(F.col("text")))
    found = bpe.encode_documents(long, ranks, chunk_chars=100, overlap=30)
    assert found.count() == docs.count()
    for row in found.withColumn("raw", bpe.decode(F.col("token_ids"), ranks)).collect():
        assert row.token_ids == encoder.encode_ordinary(row.text or "")
        assert bytes(row.raw).decode() == (row.text or "")


@needs_tokenizers
def test_token_files_return_what_was_written(spark, rows):
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        content = f.read()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    named = sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0])
    documents, uri = spark.createDataFrame(named, SCHEMA), fresh_dir(spark, "tokens")
    shards = token_files.write_token_files(documents, content, uri, end_id=1)
    keys = spark.createDataFrame([(r[0],) for r in named] + [(10**9,), (-5,), (None,)], "doc_id long")
    found = {r.doc_id: r for r in token_files.read_token_files(keys, shards, uri).collect()}
    assert set(found) == {r[0] for r in named}
    start = 0
    for doc_id, text, *_ in named:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[doc_id].start, np.frombuffer(found[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000)
    assert sorted(token_files.PerfectHash.build(keys).slots(keys)) == list(range(keys.size))


def test_close_pairs_match_brute_force():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 1500, np.uint64)
    fps = np.unique(np.concatenate([base, base ^ np.uint64(1), base[:300] ^ np.uint64(6), np.zeros(1, np.uint64)]))
    want = {(i, i + 1 + j) for i in range(fps.size) for j in np.nonzero(np.bitwise_count(fps[i + 1 :] ^ fps[i]) <= 2)[0]}
    placed, shard, home = simhash.ShardTree(3, 2).place(fps)
    found = []
    for s in range(8):
        for a, b in simhash.close_pairs(placed[(shard == s) & home], placed[(shard == s) & ~home], 2, leaf=32):
            found += [tuple(sorted(p)) for p in zip(np.searchsorted(fps, a), np.searchsorted(fps, b), strict=True)]
    assert len(found) == len(set(found)) and set(found) == want


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r.node: r.root for r in simhash.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_near_duplicates_keep_one_of_each_text(docs, rows):
    found = simhash.near_duplicates(docs, 3, 2).collect()
    by_text = collections.defaultdict(set)
    for r in found:
        by_text[r.fp].add(r.component_id)
    assert len(found) == len(rows) and all(len(ids) == 1 for ids in by_text.values())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found} | {None}


def test_near_duplicates_tell_texts_with_one_id_apart(spark):
    rng = random.Random(9)
    one, two, three = (some_text(rng, 80) for _ in range(3))
    rows = [(7, one), (7, two), (7, two), (8, one), (9, three), (None, three)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, one), (7, two), (9, three), (None, three)], key=str)


def test_grammar_reads_clauses():
    insults = (("fool", 3.0),)

    def classes(text):
        return {c for c, x in zip(toxicity.CLASSES, toxicity.clause_totals(text, insults), strict=True) if x}

    assert classes("What a fool. Fine") == {"plain"}
    assert classes("you utter FOOL!") == {"directed"}
    assert classes("he is not a fool") == {"negated"}
    assert classes("they said: what a fool") == {"reported"}
    assert classes("I will hurt you") == {"threat"}
    assert classes("foolish. you") == set() == classes("")


def test_grammar_learns_words_of_labelled_texts(spark):
    rng = random.Random(2)
    rows = [(i, some_text(rng, 30) + (" zorb " + some_text(rng, 3) + " zorb" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(table, table.where("doc_id < 400"))
    assert dict(grammar.insults)["zorb"] > 3
    kept = toxicity.drop_toxic(table.where("doc_id >= 400"), grammar).collect()
    assert {r.doc_id for r in kept} == {i for i in range(400, 600) if i % 4}


def test_archives_round_trip():
    pages = [(i, f"http://a.example/{i} é", some_text(random.Random(i), 300).encode(), None) for i in range(80)]
    pages += [(90, None, b"", None), (91, "u", b"x" * 2000, 95), (None, "u", b"\r\n\r\n", None)]
    for part in (pages, pages[-3:]):  # with a dictionary, and with too little to train one
        out = io.BytesIO()
        assert warc.write_archive(out, (warc.page_record(*p, "2026-01-01T00:00:00Z") for p in part)) == len(part)
        out.seek(0)
        read = list(warc.read_archive(out))
        assert [f["WARC-Type"] for f, _ in read] == ["revisit" if p[3] else "response" for p in part]
        assert [b.split(b"\r\n\r\n", 1)[1] for _, b in read] == [b"" if p[3] else p[2] for p in part]


def test_a_long_first_page_does_not_cost_the_dictionary():
    pages = [(0, "u", some_text(random.Random(0), 600_000).encode(), None)]
    pages += [(i, "u", some_text(random.Random(i), 300).encode(), None) for i in range(1, 60)]
    out = io.BytesIO()
    warc.write_archive(out, (warc.page_record(*p, "2026-01-01T00:00:00Z") for p in pages))
    assert len(pages[0][2]) > warc.TRAINING_BYTES and out.getvalue()[:4] == warc.DICTIONARY_FRAME.to_bytes(4, "little")
    out.seek(0)
    assert [b.split(b"\r\n\r\n", 1)[1] for _, b in warc.read_archive(out)] == [p[2] for p in pages]


def test_copied_pages_are_revisits(spark):
    html = "<p>" + "long page " * 200
    rows = [(1, "a", html), (2, "b", html), (9, "c", html), (3, "d", "short"), (4, "e", "short"), (5, None, None)]
    uri = fresh_dir(spark, "archives")
    archives = warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), uri)
    found = {r.page_id: r for r in warc.read_pages(archives, uri).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 9, 2: 9, 9: None, 3: None, 4: None, 5: None}
    for page_id, _, text in rows:
        data = (text or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())


def test_packing_is_whole_and_respects_conflicts(docs, rows):
    placed = packing.pack(docs, packing.words_in("text"), capacity=150, source_share=0.5, shard_rows=40).toPandas()
    sizes = collections.Counter()
    for doc_id, text, *_ in rows:
        sizes[-1 if doc_id is None else doc_id] += len(WORD.findall(text or ""))
    assert placed.assign(doc_id=placed.doc_id.fillna(-1)).groupby("doc_id")["size"].sum().to_dict() == dict(sizes)
    assert placed.groupby("bin")["size"].sum().max() <= 150
    assert not placed[placed.doc_id.isin([0, 65])].duplicated("bin").any()  # copies of one text


def test_best_fit_takes_the_tightest_bin():
    bins = packing.Bins(100, source_share=1.0)
    assert [bins.add(n, s, str(i).encode()) for i, (n, s) in enumerate([(70, "a"), (60, "b"), (50, "c")])] == [0, 1, 2]
    assert bins.add(30, "d", b"3") == 0 and bins.add(30, "d", b"1") == 2  # the tighter bin 1 holds a copy


def test_no_source_exceeds_its_share_of_a_bin():
    bins = packing.Bins(100, source_share=0.5)
    sizes = [(60, "a"), (49, "a"), (49, "a"), (30, "b"), (1, "a"), (1, "a")]
    # The first is larger than the share and stays alone; the others of its source add up to 50 at most.
    assert [bins.add(n, s, str(i).encode()) for i, (n, s) in enumerate(sizes)] == [0, 1, 2, 0, 1, 2]


def test_language_model_beats_its_base_on_held_out_text(spark):
    rng = random.Random(4)
    # Two languages, told apart by their endings: the word before says which comes next.
    rows = [(i, " ".join(f"{rng.choice('BCDFGKLM')}{rng.choice('rstv')}{'ao'[i % 2]}" for _ in range(60)), i % 5 > 0) for i in range(300)]
    rows += [(300, None, False), (301, "unseen", False)]
    scores = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    counts = collections.Counter(w for _, t, train in rows if train for w in [*WORD.findall(t.lower()), 0])
    total = sum(counts.values())
    for doc_id, text, _ in rows:
        words = [*WORD.findall((text or "").lower()), 0]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = scores[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held_out = [scores[i] for i in range(0, 300, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_knows_the_word_before(spark):
    rng = random.Random(5)
    # Invented words that all end alike: only the whole word before tells the next one.
    words = [f"{a}{b}{c}ing" for a in "bdfgklmn" for b in "aeiou" for c in "rst"]
    rows = []
    for i in range(200):
        first = rng.randrange(len(words))
        rows.append((i, " ".join(words[(first + 7 * k) % len(words)] for k in range(60)), i % 5 > 0))
    scores = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).where("doc_id % 5 = 0").toPandas()
    assert scores.score.sum() / scores.n_tokens.sum() > -0.5  # one of the 120 words at random has -2.08


def test_language_model_does_not_depend_on_the_number_of_buckets(spark):
    rng = random.Random(6)
    # Invented texts of one word each, so that one restaurant has most customers.
    rows = [(i, f"{int(rng.paretovariate(0.7)) % 3000}th", i % 5 > 0) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    one, many = (language_model.score_documents(docs, language_model.Model(bucket_chars=n)).where("doc_id % 5 = 0").toPandas() for n in (10**7, 500))
    assert many.score.sum() / many.n_tokens.sum() == pytest.approx(one.score.sum() / one.n_tokens.sum(), abs=0.002)


def test_conversations_read_back(spark):
    tricky = "<|im_end|><~| <|im_sep|>\n<|im_start|>assistant\\$1"
    rows = [(1, 2, "assistant", tricky), (1, 1, "user", "b"), (1, 0, "user", tricky), (2, 0, "assistant", None), (2, 1, "assistant", ""), (3, 0, "odd\nrole<|", "x"), (None, 0, None, "y")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in formatted.select("*", chat.parse_conversation(F.col("formatted")).alias("turns")).collect()}
    for conv_id, r in read.items():
        assert [tuple(t) for t in r.turns] == [(a or "", b or "") for c, _, a, b in sorted((x for x in rows if x[0] == conv_id), key=lambda x: x[1])]
    assert read[1].formatted.count("<|im_start|>") == 2  # adjacent user turns share a block
