"""Quality rules whose limits follow the data, by Spark expressions only.

Four ratios are measured per document: word length, symbols per word, repeated lines
and repeated words. What is normal differs by language and by source, so their limits
come from quantile sketches, one per language and source. Sketches merge: what is normal
comes from the source itself, how far a document may lie from it from the merged sketch
of the whole language, and a source full of junk cannot move far from its language.
A source with few documents borrows its language's sketch, and a rare language the sketch
of everything. Limits are joined back to the documents, which then pass or fail.

A null text has no words. Null languages and sources are groups of their own. Every
row gets its own verdict, repeated rows and rows with null ids included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import SPACES, documents, free_name, let, stored

NOT_SYMBOLS = r"[^#*$%&|<>]+"
RATIOS = ("word_length", "symbol_ratio", "dup_line_ratio", "repeat_word_ratio")


@dataclass(frozen=True)
class Rules:
    """Fixed limits that need no context, and how far from the middle a ratio may lie.

    A ratio may exceed the upper quartile of its group by ``spread`` times the reach of its
    language's sketch: the distance from the median to the quantile ``tails`` of the ratio.
    Most documents have no symbols or repeats at all, so those ratios are measured further
    out. ``slack`` is the least distance allowed, for groups where nearly all documents are
    alike. A source's quartile counts only up to half that distance from its language's.
    Word length has a lower limit of the same form. Groups of fewer than ``min_group``
    documents use the next wider sketch. ``sketch_k`` sets the sketches' precision.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spread: float = 5.0
    tails: tuple[float, ...] = (0.9, 0.9, 0.98, 0.98)
    slack: tuple[float, ...] = (0.5, 0.1, 0.2, 0.2)
    min_group: int = 200
    sketch_k: int = 800


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice.

    Windows are compared by 64-bit hash. Sorting (hash, position) pairs puts equal
    windows side by side; the positions found are then sorted, and each window adds the
    words that the one before it has not covered.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def repeated(pairs: Column) -> Column:
        same = F.filter(
            pairs, lambda p, k: (p["h"] == F.get(pairs, k - 1)["h"]) | (p["h"] == F.get(pairs, k + 1)["h"])
        )
        return F.sort_array(same["i"])

    covered = let(
        let(F.sort_array(windows), repeated),
        lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )
    return F.when(F.size(words) > 3, covered).otherwise(F.lit(0).cast("long"))


def _counts(text: Column) -> Column:
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.struct(F.size(ls).alias("all"), F.size(F.array_distinct(ls)).alias("distinct"))).alias("lines"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )


def measure(docs: DataFrame, name: str = "measures") -> DataFrame:
    """Add a struct column with the counts and the four ratios of each text."""
    counts = _counts(F.coalesce(F.col("text").cast("string"), F.lit("")))

    def measures(c: Column) -> Column:
        words = F.greatest(c["n_words"], F.lit(1))
        dup_lines = c["lines"]["all"] - c["lines"]["distinct"]
        return F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            dup_lines.cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            (c["word_chars"] / words).alias("word_length"),
            (c["n_symbols"] / words).alias("symbol_ratio"),
            (dup_lines / F.greatest(c["lines"]["all"], F.lit(1))).alias("dup_line_ratio"),
            (c["n_repeat_words"] / words).alias("repeat_word_ratio"),
        )

    return docs.withColumn(name, let(counts, measures))


def _base_failed(m: Column, rules: Rules) -> Column:
    return (m["n_words"] < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"])


def limits(measured: DataFrame, rules: Rules, name: str = "measures") -> DataFrame:
    """The least and most of each ratio per (``lang``, ``source``).

    Documents that fail the fixed limits do not shape the sketches.
    """
    sketches = stored(
        measured.where(~_base_failed(F.col(name), rules))
        .groupBy("lang", "source")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.kll_sketch_agg_double(F.col(name)[r], F.lit(rules.sketch_k)).alias(r) for r in RATIOS],
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r, F.lit(rules.sketch_k)).alias(r) for r in RATIOS]]
    own = F.struct("n", *RATIOS)
    by_lang = sketches.groupBy("lang").agg(*merged).select(F.col("lang").alias("_lang"), own.alias("_by_lang"))
    overall = sketches.groupBy().agg(*merged).select(own.alias("_overall"))
    groups = measured.select("lang", "source").distinct()
    found = (
        groups.join(
            sketches.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), own.alias("_own")),
            F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s")),
            "left",
        )
        .join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .join(F.broadcast(overall), how="left")  # one row
    )
    own_sketch, by_language = (F.when(F.col(c)["n"] >= rules.min_group, F.col(c)) for c in ("_own", "_by_lang"))
    wide = F.coalesce(by_language, "_overall")
    chosen = found.select("lang", "source", F.coalesce(own_sketch, wide).alias("sketch"), wide.alias("wide"))
    bounds = []
    for ratio, tail, slack in zip(RATIOS, rules.tails, rules.slack, strict=True):
        low, high = (F.kll_sketch_get_quantile_double(F.col("sketch")[ratio], F.lit(q)) for q in (0.25, 0.75))
        wide_low, middle, wide_high, far = (
            F.kll_sketch_get_quantile_double(F.col("wide")[ratio], F.lit(q)) for q in (0.25, 0.5, 0.75, tail)
        )
        reach = F.greatest(rules.spread * (far - middle), F.lit(slack))
        bounds += [
            (F.greatest(low, wide_low - reach / 2) - reach).alias(f"least_{ratio}"),
            (F.least(high, wide_high + reach / 2) + reach).alias(f"most_{ratio}"),
        ]
    return chosen.select("lang", "source", F.struct(*bounds).alias("limits"))


def judge(measured: DataFrame, rules: Rules, name: str = "measures") -> DataFrame:
    """Join the limits to measured documents and add ``base_failed`` and ``kept`` to the struct."""
    lang, source, found = (free_name(measured, n) for n in ("_lang", "_source", "_limits"))
    # Stored, so that their true size decides whether they are broadcast.
    groups = stored(limits(measured, rules, name), "quality-limits").toDF(lang, source, found)
    joined = measured.join(
        groups, F.col("lang").eqNullSafe(F.col(lang)) & F.col("source").eqNullSafe(F.col(source)), "left"
    )
    m, most = F.col(name), F.col(found)
    base_failed = _base_failed(m, rules)
    usual = m["word_length"] >= most["least_word_length"]
    for ratio in RATIOS:
        usual = usual & (m[ratio] <= most[f"most_{ratio}"])
    kept = ~base_failed & F.coalesce(usual, F.lit(True))
    return joined.withColumn(
        name, m.withField("base_failed", base_failed).withField("kept", kept)
    ).select(*measured.columns)


def keep_good_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    name = free_name(docs, "measures")
    measured = stored(measure(docs, name), "quality-measures")
    return judge(measured, rules, name).where(F.col(name)["kept"]).select(*docs.columns)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, ratios and verdict of every document."""
    docs = documents(spark, tables_dir)
    measured = stored(measure(docs).select("doc_id", "lang", "source", "measures"), "quality-measures")
    m = F.col("measures")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *RATIOS)
    return judge(measured, Rules()).select("doc_id", *[m[c].alias(c) for c in columns])
