"""Byte-level BPE encoding and decoding.

A text of ordinary length is encoded by the task that reads it. A very long one is cut
into overlapping chunks that many tasks split into pre-tokens at once. A chunk starts
at an arbitrary character, so its first pre-tokens may be wrong, but once it shares a
boundary with the chunk before it, both go on alike. The text is cut at such shared
boundaries, its pieces are encoded in parallel, and their ids are joined in order. A
text whose chunks do not agree within an overlap (one endless word, say) is encoded
whole. The ids are those of encoding each whole text at once.

Decoding concatenates the raw bytes of the ids.

A null text encodes as an empty one. Every row keeps its own result, repeated rows and
rows with null ids included; all other columns pass through.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.common import documents, free_name, send_small_batches, stored
from murmur.session import ship_package

#: Contractions, then runs of letters, digits or other signs with at most one leading
#: space, then white space. The rank files were made with this split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> bytes:
    """The content of a rank file; tasks receive it with their code (under 1 MB)."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _vocabulary(ranks: bytes):
    """The encoder, and the bytes of each id. Made once per Python worker."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    by_id = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        by_id[rank] = token
    return encoder, by_id


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int32)))


def encode(text: Column, ranks: bytes) -> Column:
    """The token ids of a text, as an array of int."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder, _ = _vocabulary(ranks)
        return _lists([encoder.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts])

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that an array of token ids stands for; null for a null array."""

    @F.arrow_udf("binary")
    def raw(lists: pa.Array) -> pa.Array:
        _, by_id = _vocabulary(ranks)
        found = by_id.__getitem__
        return pa.array(
            [None if ids is None else b"".join(map(found, ids.values.to_numpy().tolist())) for ids in lists], pa.binary()
        )

    return raw(ids)


def _cut_chunks(chunk_chars: int, overlap: int):
    """Texts to rows (``digest``, ``k``, ``start``, ``chunk``); a chunk reaches ``overlap`` into the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"], strict=True):
                text = text.as_py()
                starts = range(0, len(text), chunk_chars)
                yield pa.RecordBatch.from_pydict(
                    {
                        "digest": [digest.as_py()] * len(starts),
                        "k": pa.array(range(len(starts)), pa.int32()),
                        "start": pa.array(starts, pa.int64()),
                        "chunk": [text[s : s + chunk_chars + overlap] for s in starts],
                    }
                )

    return cut


def _boundaries(chunk_chars: int, overlap: int):
    """For each chunk, the pre-token boundaries in the overlap at its start and at its end.

    Positions count from the start of the text. Only boundaries behind a character that
    is not white space qualify: the split of white space depends on what follows it. The
    last pre-token may go on behind the chunk, so its end is left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(PATTERN)
        for batch in batches:
            heads, tails = [], []
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"].to_pylist(), strict=True):
                ends = [m.end() for m in split.finditer(chunk)][:-1]
                ends = [e for e in ends if not chunk[e - 1].isspace()]
                heads.append([start + e for e in ends if e <= overlap])
                tails.append([start + e for e in ends if e >= chunk_chars])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], batch["k"], pa.array(heads, longs), pa.array(tails, longs)], ["digest", "k", "head", "tail"]
            )

    return find


def _encode_long(texts: DataFrame, ranks: bytes, chunk_chars: int, overlap: int) -> DataFrame:
    """Encode distinct long texts (``digest``, ``text``) to (``digest``, ``ids``)."""
    chunks = texts.mapInArrow(_cut_chunks(chunk_chars, overlap), "digest string, k int, start long, chunk string")
    chunks = stored(chunks.repartition("digest", "k"), "text-chunks")
    bounds = chunks.mapInArrow(
        _boundaries(chunk_chars, overlap), "digest string, k int, head array<long>, tail array<long>"
    )
    in_order = Window.partitionBy("digest").orderBy("k")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    cuts = bounds.select("digest", "k", F.when(F.col("k") == 0, F.lit(0).cast("long")).otherwise(shared).alias("from"))
    cuts = cuts.select(
        "*",
        F.lead("from").over(in_order).alias("to"),
        F.max(F.col("from").isNull()).over(Window.partitionBy("digest")).alias("apart"),
    )
    cuts = stored(cuts, "text-cuts")
    # Without a next cut the piece reaches to the end of the text.
    length = F.coalesce(F.col("to") - F.col("from"), F.lit(2**31 - 1)).cast("int")
    pieces = (
        chunks.join(cuts.where(~F.col("apart")), ["digest", "k"])
        .select("digest", "k", F.substr("chunk", (F.col("from") - F.col("start") + 1).cast("int"), length).alias("piece"))
    )
    ordered = F.sort_array(F.collect_list(F.struct("k", "ids")))
    joined = (
        pieces.select("digest", "k", encode(F.col("piece"), ranks).alias("ids"))
        .groupBy("digest")
        .agg(ordered.alias("pieces"))
        .select("digest", F.flatten("pieces.ids").alias("ids"))
    )
    whole = texts.join(cuts.where("apart").select("digest").distinct(), "digest", "left_semi")
    return joined.unionByName(whole.select("digest", encode(F.col("text"), ranks).alias("ids")))


def encode_documents(
    docs: DataFrame, ranks: bytes, out: str = "token_ids", chunk_chars: int = 32_768, overlap: int = 512
) -> DataFrame:
    """Add the token ids of ``text`` as the column ``out``.

    Texts longer than ``chunk_chars`` are encoded in pieces, copies of one only once. A column
    that has the name already is replaced.
    """
    docs = docs.drop(out)
    ship_package(docs.sparkSession)
    send_small_batches(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    long = F.char_length(text) > chunk_chars
    digest = free_name(docs, "digest")
    long_docs = docs.where(long).withColumn(digest, F.sha2(text, 256))
    texts = stored(long_docs.groupBy(F.col(digest).alias("digest")).agg(F.first("text").alias("text")), "long-texts")
    encoded = _encode_long(texts, ranks, chunk_chars, overlap).toDF(digest, out)
    # The one-element explode keeps the ids a column: used inside a later Python
    # function, the expression would be moved there and every text encoded again.
    return (
        docs.where(~long)
        .select(*docs.columns, F.explode(F.array(encode(text, ranks))).alias(out))
        .unionByName(long_docs.join(encoded, digest).select(*docs.columns, out))
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of its decoded bytes."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = encode_documents(documents(spark, tables_dir).select("doc_id", "text"), ranks)
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )
