"""Toxicity by a weighted grammar of clauses.

Words alone do not decide. An insult or threat opens a look at its clause, which a
finite-state transducer reads word by word. It is composed of four small ones: one knows
whether a person is addressed nearby, one whether a negation came just before, one
whether someone is quoted, one emits the insults and threats with their weights. The
composed machine puts each weight into a class: plain, directed at someone, negated,
reported, or a threat. A logistic function of the class totals gives the score.

A short general word list starts the grammar. Labelled documents add the insults of
their languages, with log-odds as weights, and fit the logistic function. A word counts
as evidence only by the variety of its neighbours, so copies of one toxic text teach
nothing beyond that text.

A null text is empty and scores as one without matches; every row gets a score.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import documents, let, row_folds, send_small_batches, stored
from murmur.session import ship_package
from murmur.sources.tables import read_table

INSULTS = """idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting
clown fool coward imbecile jerk bastard idiotisch dummkopf abschaum imbécile crétin ordure estúpido imbécil basura"""
THREATS = "kill hurt destroy stab shoot strangle töten umbringen tuer frapper matar golpear"
TARGETS = "you your yourself he she him her they them du dich dein ihr tu toi vous votre tú usted vosotros"
NEGATIONS = "not no never isn aren nicht kein keine nie pas jamais nunca"
REPORTS = "said says called wrote quoted claimed alleged sagte schrieb dit écrit dijo escribió"

#: Weight of a listed word before labels say anything, and of each threat.
LISTED_WEIGHT = 3.0
#: Labelled rows that the grammar is fitted on, about. More are sampled by hash.
TRAINING_ROWS = 50_000
REJECT_AT = 0.7

CLASSES = ("plain", "directed", "negated", "reported", "threat")
_CLAUSE_END = re.compile(r"[.!?;\n]")
_WORD = re.compile(r"[^\W\d_]+")

Machine = dict[tuple[int, str], int]
_SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")


def _within(opener: str, reach: int) -> Machine:
    """A machine whose state counts down from ``reach`` after each ``opener``; 0 is neutral."""
    return {(s, c): reach if c == opener else max(0, s - 1) for s in range(reach + 1) for c in _SYMBOLS}


#: An insult is directed within 5 words of a target, negated within 3 of a negation, and
#: reported when the clause has a verb of speech before it.
TARGET, NEGATION = _within("target", 5), _within("negation", 3)
REPORT: Machine = {(s, c): int(s or c == "report") for s in (0, 1) for c in _SYMBOLS}


@functools.lru_cache(maxsize=1)
def composed() -> dict[tuple[tuple[int, int, int], str], tuple[tuple[int, int, int], str | None]]:
    """The product of the machines: (state, symbol) to (next state, class of an emitted weight)."""
    table = {}
    for t, n, r in itertools.product(range(6), range(4), range(2)):
        for symbol in _SYMBOLS:
            emitted = None
            if symbol in ("insult", "threat"):
                usual = "threat" if symbol == "threat" else "directed" if t else "plain"
                emitted = "reported" if r else "negated" if n else usual
            table[(t, n, r), symbol] = (TARGET[t, symbol], NEGATION[n, symbol], REPORT[r, symbol]), emitted
    return table


@dataclass(frozen=True)
class Grammar:
    """Weighted insults, and the logistic function over the class totals (constant last)."""

    insults: tuple[tuple[str, float], ...]
    coefficients: tuple[float, ...] = (1.0, 1.2, 0.5, 0.5, 1.2, -4.0)


@functools.lru_cache(maxsize=2)
def _finder(insults: tuple[tuple[str, float], ...]):
    """An automaton that finds insults and threats, and the symbol and weight of each word."""
    import ahocorasick

    symbols = {w: (kind, 0.0) for kind, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words.split()}
    openers = {w: ("threat", LISTED_WEIGHT) for w in THREATS.split()} | {w: ("insult", x) for w, x in insults}
    automaton = ahocorasick.Automaton()
    for word in openers:
        automaton.add_word(word, len(word))
    automaton.make_automaton()
    return automaton, symbols | openers


def clause_totals(text: str, insults: tuple[tuple[str, float], ...]) -> list[float]:
    """The weights that the grammar finds in a text, summed by class."""
    automaton, symbols = _finder(insults)
    steps, totals, done = composed(), dict.fromkeys(CLASSES, 0.0), 0
    text = text.lower()
    for last, length in automaton.iter(text):
        before, after = last - length, last + 1
        if last < done or (before >= 0 and text[before].isalpha()) or (after < len(text) and text[after].isalpha()):
            continue  # in a clause already read, or inside a longer word
        start = max(text.rfind(c, done, before + 1) for c in ".!?;\n") + 1
        start = max(start, done)
        end = _CLAUSE_END.search(text, last)
        done = end.start() if end else len(text)
        state = (0, 0, 0)
        for word in _WORD.findall(text, start, done):
            symbol, weight = symbols.get(word, ("other", 0.0))
            state, emitted = steps[state, symbol]
            if emitted:
                totals[emitted] += weight
    return [math.log1p(totals[c]) for c in CLASSES]


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The score of a text, from 0 to 1."""
    *slopes, constant = grammar.coefficients

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        totals = np.array([clause_totals(t.as_py() or "", grammar.insults) for t in texts]).reshape(-1, len(CLASSES))
        return pa.array(1 / (1 + np.exp(-np.clip(totals @ np.array(slopes) + constant, -30, 30))))

    return score(text)


def learn_insults(labelled: DataFrame) -> tuple[tuple[str, float], ...]:
    """Words that mark toxic texts, with log-odds weights, from rows (``text``, ``toxic``).

    A word's neighbours on the left fall into 64 groups; the groups seen around it in
    toxic texts are its evidence. Chance alone should not bring any word of the whole
    vocabulary over the bar.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")

    def group(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(64)).cast("int")

    near = let(words, lambda ws: F.transform(ws, lambda w, i: F.struct(w.alias("word"), group(F.get(ws, i - 1)).alias("left"))))
    pairs = labelled.select("toxic", F.inline(near)).where("word != ''")
    toxic = F.col("toxic") == 1
    seen = stored(
        pairs.groupBy("word").agg(
            F.bit_count(F.bit_or(F.when(toxic, F.expr("shiftleft(1L, left)")).otherwise(F.lit(0).cast("long")))).alias("spread"),
            F.count_if(toxic).alias("bad"),
            F.count_if(~toxic).alias("good"),
        ),
        "word-evidence",
    )
    sizes = seen.agg(F.count(F.lit(1)).alias("words"), F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    n_bad, n_good = sizes["bad"] or 0, sizes["good"] or 0
    listed = {w: LISTED_WEIGHT for w in INSULTS.split()}
    if not n_bad or not n_good:
        return tuple(sorted(listed.items()))
    odds = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((F.col("good") + 0.5) / (n_good + 1))
    bar = math.log(sizes["words"] + 1) / -math.log(n_bad / (n_bad + n_good))
    # The labelled sample bounds how many words can pass.
    found = seen.withColumn("weight", odds).where(
        ((F.col("spread") > bar) & (F.col("weight") > 3)) | (F.col("word").isin(*listed) & (F.col("bad") + F.col("good") > 10))
    )
    learned = {r["word"]: max(0.0, r["weight"]) for r in found.select("word", "weight").collect()}
    return tuple(sorted((listed | learned).items()))


def _fit(features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton's method, pulled towards the prior coefficients."""
    x, w = np.column_stack([features, np.ones(len(features))]), prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (labels - p) - ridge * (w - prior))
        w += np.clip(step, -2, 2)
    return w


def learn_grammar(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Grammar:
    """Fit a grammar to documents and their ``toxic`` labels (``doc_id``, ``toxic``), joined by ``doc_id``.

    Only about ``training_rows`` labels are used, chosen by hash; the driver receives six
    numbers for each.
    """
    ship_package(docs.sparkSession)
    send_small_batches(docs.sparkSession)
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, usable.count()))) < training_rows
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The sample is of bounded size; broadcasting it keeps the texts where they are.
    labelled = stored(texts.join(F.broadcast(usable.where(share)), "doc_id").select("text", "toxic"), "labelled-texts")
    grammar = Grammar(learn_insults(labelled))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [clause_totals(t.as_py(), grammar.insults) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"].cast(pa.int32()), "totals": pa.array(rows, pa.list_(pa.float64()))})

    rows = labelled.mapInArrow(totals, "toxic int, totals array<double>").toPandas()
    if rows.empty:
        return grammar
    fitted = _fit(np.array(rows["totals"].tolist()), rows["toxic"].to_numpy(), np.array(grammar.coefficients))
    return Grammar(grammar.insults, tuple(fitted.tolist()))


def learned_grammar(spark: SparkSession, tables_dir: str, folds: int = 3, held_out: int = 1) -> Grammar:
    """A grammar from the ``labels`` table, without the labels of one fold."""
    labels = read_table(spark, tables_dir, "labels").where(row_folds("doc_id", folds) != held_out)
    return learn_grammar(documents(spark, tables_dir), labels)


def drop_toxic(docs: DataFrame, grammar: Grammar, reject_at: float = REJECT_AT) -> DataFrame:
    """The documents that score below ``reject_at``, with all their columns."""
    ship_package(docs.sparkSession)
    send_small_batches(docs.sparkSession)
    return docs.where(toxicity(F.col("text").cast("string"), grammar) < reject_at)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, by a grammar that has not seen the labels of the held-out fold."""
    score = toxicity(F.col("text"), learned_grammar(spark, tables_dir))
    scored = documents(spark, tables_dir).select("doc_id", F.explode(F.array(score)).alias("score"))
    return scored.select(
        "doc_id",
        (row_folds("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"),
    )
