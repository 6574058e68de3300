"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder
of input tables. All stages but the last return documents with their columns unchanged:

1. toxic documents go, by a grammar learned from the ``labels`` table;
2. documents of unusual quality for their language and source go;
3. of equal texts one document stays;
4. of near-duplicates one document stays;
5. what is left is packed into fixed-length sequences.

``run`` applies all stages to the ``documents`` table and writes each result as Parquet,
so a stage that fails can start again from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.llm import exact_dedup, packing, quality, simhash, toxicity
from murmur.llm.common import documents
from murmur.session import fresh_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.learned_grammar(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, fresh_dir(spark, "digest-index")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, packing.words_in("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder, docs = fresh_dir(spark, "corpus"), documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
