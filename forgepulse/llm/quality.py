"""Quality rules for texts, as a cascade that tries the most useful rule first.

All of it is DataFrame functions. A rule is a condition on the text. On a bounded
sample each rule's running time and its share of rejections are measured; the
rules then run in the order of rejections per second. A text that one rule
rejects is not looked at by the next, so a costly rule sees only what is left.
The order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.tables import read, save

SPACE = "[\\x20\\x09-\\x0D]+"
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
#: Texts that rules are timed on.
SAMPLE_ROWS = 2000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Everything between ASCII white space; a null text has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_chars(text: Column) -> Column:
    return F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")).cast("long")


def symbols(text: Column) -> Column:
    """Characters of markup and filler."""
    return F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), "[^#*$%&|<>]+", "")).cast("long")


def lines(text: Column) -> Column:
    """Lines that have a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(text_words: Column) -> Column:
    """Words inside any run of five words that occurs twice or more, all its occurrences included.

    Each run becomes one number: its hash above, its position in the low bits.
    Sorted, equal runs are neighbours.
    """
    zero = F.lit(0).cast("long")

    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        run = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))
        packed = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.coalesce(F.call_function("shiftleft", run(i), bits).bitwiseOR(i.cast("long")), zero),
        )
        high = lambda x: F.call_function("shiftright", x, bits)
        again = lambda runs: F.filter(
            runs, lambda x, i: F.coalesce(high(x) == high(F.get(runs, i - 1)), F.lit(False)) | F.coalesce(high(x) == high(F.get(runs, i + 1)), F.lit(False))
        )
        place = lambda x: F.coalesce(x - F.call_function("shiftleft", high(x), bits), zero)
        places = let(F.sort_array(packed), lambda runs: F.sort_array(F.transform(again(runs), place)))
        width = lambda at: F.transform(at, lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW).cast("long"))))
        return let(places, lambda at: F.aggregate(width(at), zero, lambda s, x: s + x))

    hashes = F.transform(text_words, lambda w: F.xxhash64(w))
    return F.when(F.size(text_words) <= WINDOW, zero).otherwise(let(hashes, covered))


@dataclass(frozen=True)
class Rule:
    """``rejects`` says of a text column whether the text fails."""

    name: str
    rejects: Callable[[Column], Column]


def _few_words(text: Column) -> Column:
    return F.size(words(text)) < MIN_WORDS


def _repeats_itself(text: Column) -> Column:
    return let(words(text), lambda w: 100 * repeated_words(w) > MAX_REPEATED_PERCENT * F.size(w))


BASE_RULES = (Rule("few words", _few_words), Rule("repeated passages", _repeats_itself))
RULES = BASE_RULES + (
    Rule("markup or filler", lambda text: 10 * symbols(text) > F.size(words(text))),
    Rule("repeated lines", lambda text: let(lines(text), lambda x: 10 * (F.size(x) - F.size(F.array_distinct(x))) > 3 * F.size(x))),
    Rule("odd word length", lambda text: let(F.size(words(text)), lambda n: (word_chars(text) < 2 * n) | (word_chars(text) > 15 * n))),
)


def by_rejections_per_second(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules in the order in which they should run on ``docs``."""
    rows = docs.count()
    if not rows:
        return list(rules)
    sample = save(docs.select("text").sample(min(1.0, sample_rows / rows), seed=7), "quality-sample")

    def worth(rule: Rule) -> float:
        began = time.monotonic()
        rejected = sample.agg(F.avg(rule.rejects(F.col("text")).cast("int"))).first()[0] or 0.0
        return rejected / (time.monotonic() - began)

    worth(rules[0])  # the first run also loads code
    return sorted(rules, key=worth, reverse=True)


def first_failed_rule(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> Column:
    """The name of the first rule that rejects ``text``, or null; later rules are then skipped."""
    first, *rest = by_rejections_per_second(docs, rules)
    failed = F.when(first.rejects(F.col("text")), first.name)
    for rule in rest:
        failed = failed.when(rule.rejects(F.col("text")), rule.name)
    return failed


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` (``text`` and any others) that no rule rejects. A null or empty text has too few words."""
    return docs.where(first_failed_rule(docs, rules).isNull())


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept.

    The base rules are read off the measures; the cascade runs the others.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    measured = docs.select("doc_id", "text", words(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), word_chars(F.col("text")).alias("word_chars"),
        symbols(F.col("text")).alias("n_symbols"), repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"), first_failed_rule(docs, RULES[len(BASE_RULES) :]).alias("failed_rule"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & F.col("failed_rule").isNull()).drop("failed_rule")
