"""Rule-based document filtering with cutoffs of controlled risk.

Each rule rejects documents in which one measure is too high. How high is not
guessed: documents labelled as good are counted per stratum (their language),
and a rule's cutoff is the strictest one for which an exact binomial bound
still guarantees that few good documents are rejected. The cutoffs of a rule
are tested from the most lenient one on, up to the first failure, so only the
number of rules and strata needs a correction. A stratum without enough labels
for the guarantee gets no cutoff, and the rule rejects nothing there.

Texts are measured by column expressions. Every stratum's cutoffs are worked out
from its counts in a table that the documents look them up in, so there may be any
number of strata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import WHITE_SPACE, saved
from coview.operators.skew import lookup_join
from coview.session import load_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Good documents that all rules together may reject in a stratum, and the
# probability that any of these guarantees fails.
FALSE_REJECTION = 0.05
ERROR = 0.05

# Measures by rule in SQL, each with its cutoffs from lenient to strict.
_SHARES = [0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01]
RULES = {
    "symbols": ("n_symbols / word_chars", _SHARES),
    "repeated_words": ("n_repeat_words / n_words", _SHARES),
    "duplicate_lines": ("n_dup_lines / _lines", _SHARES),
    "capitals": ("_capitals / word_chars", _SHARES),
    "exclamations": ("_exclamations / n_words", _SHARES),
    "long_words": ("word_chars / n_words", [100, 50, 30, 20, 15, 12, 10, 9, 8]),
}


def _without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs again in the array.

    Windows are sorted by hash with their places, so equal ones are neighbors.
    """
    places = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i")))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts behind the rules; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.translate(text, WHITE_SPACE[1:], " " * len(WHITE_SPACE[1:]))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    rows = (
        docs.withColumn("_words", F.filter(F.split(spaced, " ", -1), lambda w: w != ""))
        .withColumn("_full_lines", lines)
        .withColumn("_windows", _repeated_words(F.col("_words")))
    )
    distinct = F.size(F.array_distinct(F.transform("_windows", lambda w: w["h"])))
    # Only texts with a repeated window are sorted.
    rows = rows.withColumn(
        "_sorted", F.when(distinct < F.size("_windows"), F.array_sort("_windows")).otherwise(F.array().cast("array<struct<h:long,i:int>>"))
    )
    ordered = F.col("_sorted")
    same = lambda w, k: (k >= 0) & (k < F.size(ordered)) & (F.get(ordered, k)["h"] == w["h"])
    repeated = F.filter(ordered, lambda w, k: F.coalesce(same(w, k - 1) | same(w, k + 1), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    return rows.select(
        *[F.col(c) for c in docs.columns],
        F.size("_words").cast("long").alias("n_words"),
        _without(text, WHITE_SPACE).cast("long").alias("word_chars"),
        (F.char_length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_full_lines") - F.size(F.array_distinct("_full_lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.size("_full_lines").alias("_lines"),
        (F.char_length(text) - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("_capitals"),
        (F.char_length(text) - _without(text, "!")).alias("_exclamations"),
    )


def binomial_tail(rejected: int, total: int, rate: float) -> float:
    """Probability of at most ``rejected`` in ``total`` draws that each succeed with ``rate``."""
    log = lambda k: (
        math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
        + k * math.log(rate) + (total - k) * math.log1p(-rate)
    )
    return min(1.0, math.fsum(math.exp(log(k)) for k in range(rejected + 1)))


def log_binomial_tail(rejected: Column, total: Column, rate: float) -> Column:
    """Natural logarithm of :func:`binomial_tail` for columns of counts."""
    none = total * math.log1p(-rate)
    numbers = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<long>"))

    def add(sums: Column, k: Column) -> Column:
        term = sums["term"] + F.log((total - k + 1) / k * (rate / (1 - rate)))
        larger, smaller = F.greatest(sums["tail"], term), F.least(sums["tail"], term)
        return F.struct(term.alias("term"), (larger + F.log1p(F.exp(smaller - larger))).alias("tail"))

    return F.aggregate(numbers, F.struct(none.alias("term"), none.alias("tail")), add, lambda sums: sums["tail"])


def strictest_cutoff(cutoffs: list[float], rejected: list[int], total: int, rate: float, error: float) -> float | None:
    """The last cutoff, from lenient to strict, up to which each is shown to reject under ``rate``."""
    best = None
    for cutoff, count in zip(cutoffs, rejected, strict=True):
        if count > rate * total or binomial_tail(count, total, rate) > error:
            break
        best = cutoff
    return best


def _value(rule: str) -> Column:
    """The measure of a rule; null where it has nothing to divide by."""
    return F.expr(RULES[rule][0].replace(" / ", " / nullif(") + ", 0)")


def learn_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``stratum`` and a column per rule: the cutoff that the labelled good documents support, or null."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    counts = [
        F.count_if(_value(rule) > cutoff).alias(f"{rule}_{k}")
        for rule, (_, cutoffs) in RULES.items()
        for k, cutoff in enumerate(cutoffs)
    ]
    known = measured.where(~_base_failed()).join(good, "doc_id").groupBy("stratum").agg(F.count(F.lit(1)).alias("total"), *counts)
    known = saved(known, "stratum-counts")
    rate, error = FALSE_REJECTION / len(RULES), ERROR / (len(RULES) * max(1, known.count()))

    tried = [
        F.struct(F.lit(rule).alias("rule"), F.lit(k).alias("place"), F.col(f"{rule}_{k}").alias("rejected"))
        for rule, (_, cutoffs) in RULES.items()
        for k in range(len(cutoffs))
    ]
    tried = known.select("stratum", "total", F.inline(F.array(*tried)))
    rejected, total = F.col("rejected"), F.col("total")
    # Counts over the rate fail anyway, which spares their long sums.
    fails = F.when(rejected > rate * total, True).otherwise(log_binomial_tail(rejected, total, rate) > math.log(error))
    best = []
    for rule, (_, cutoffs) in RULES.items():
        first_failure = F.coalesce(F.min(F.when(fails & (F.col("rule") == rule), F.col("place"))), F.lit(len(cutoffs)))
        best.append(F.get(F.array(*[F.lit(float(c)) for c in cutoffs]), first_failure - 1).alias(rule))
    return tried.groupBy("stratum").agg(*best)


def _base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs (doc_id, text, lang)``.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated windows; ``kept`` is false for these and for documents over
    a learned cutoff. A null ``lang`` is a stratum of its own. Labels that are
    null or belong to no document are ignored.
    """
    columns = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    measured = saved(measure(columns).drop("text"), "text-measures")
    too_high = F.lit(False)
    for rule in RULES:
        too_high = too_high | F.coalesce(_value(rule) > F.col(rule), F.lit(False))
    judged = lookup_join(measured, saved(learn_cutoffs(measured, labels), "stratum-cutoffs"), "stratum", how="left")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _base_failed().alias("base_failed"),
        (~_base_failed() & ~too_high).alias("kept"),
    )


def rule_filtered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule verdicts for the whole ``documents`` table, with cutoffs learned from ``labels``."""
    return apply_rules(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
