"""Quality rules for documents, judged one by one and by their host.

Each document gets counts (words, symbols, lines, repeated lines, repeated
word windows). It fails the base rules when it is too short or repeats its
words too much, and more rules when it has many symbols or repeated lines.
Hosts are judged by the share of their documents that fail any rule. A host
with few documents says little about itself, so its share is shrunk towards
the corpus by a beta prior fitted to the shares of all hosts (by moments).

A document is rejected for its own failures only. The base rules are final.
How far it is above the limits for symbols and lines is weighed with its
host's rate: a host that seldom fails is excused a share little above a limit,
one that often fails is not. Documents without failures stay, whatever their
host.

Only DataFrame functions run here: the per-document counts are one
projection over the scan, hosts are one pre-aggregated groupBy.

Defined cases: null or empty text has no words and fails; a null host is a
host of its own; repeated rows are judged alike and each counts for its
host; an empty table gives an empty result; other columns pass through
unchanged, and added names that clash with them replace them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.words import SPACES, bind, words_of

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """A document fails the base rules with fewer than ``min_words`` words, or with
    more than ``max_repeat_percent`` percent of them in a repeated window of
    ``window`` words. It fails others with more than ``max_symbol_percent``
    symbols in 100 words or ``max_dup_line_percent`` repeated lines in 100. Hosts
    with a shrunk failure rate of ``max_host_rate`` or more are excused nothing."""

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    symbols: str = "#*$%&|<>"
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_rate: float = 0.5


def repeated_words(words: Column, window: int) -> Column:
    """Words inside any run of ``window`` words that occurs at least twice."""

    def covered(starts: Column) -> Column:
        # Starts are in order: each covers up to the next start, or its whole window.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("last")),
            lambda acc, at: F.struct(
                (acc["n"] + F.least(F.lit(window), at - acc["last"])).cast("long").alias("n"), at.alias("last")
            ),
        )["n"]

    def starts_of_repeats(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return bind(
            placed,
            lambda p: F.array_sort(
                F.transform(
                    F.filter(
                        F.transform(
                            p,
                            lambda x, i: F.struct(
                                x["at"].alias("at"),
                                (
                                    F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                                    | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
                                ).alias("twice"),
                            ),
                        ),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["at"],
                )
            ),
        )

    def count(w: Column) -> Column:
        hashes = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, window)]),
        )
        return bind(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
                covered(starts_of_repeats(h))
            ),
        )

    return bind(words, count)


def document_counts(text: Column, rules: QualityRules) -> Column:
    """The counts of one text, as a struct with the fields ``COUNTS``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return bind(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, rules.symbols, ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w, rules.window).alias("n_repeat_words"),
        ),
    )


def times_limit(part: str, whole: str, percent: int) -> Column:
    """How many times its limit the share ``part`` of ``whole`` is; 0 if it is within."""
    over = 100 * F.col(part) > percent * F.col(whole)
    return F.when(over, 100 * F.col(part) / (percent * F.greatest(whole, F.lit(1)))).otherwise(F.lit(0.0))


def with_counts(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """Add the counts of each document, ``base_failed``, and ``excess``: how many
    times their limits its symbols and repeated lines are, 0 if within."""
    counted = docs.withColumn("__counts", document_counts(F.col(text), rules))
    return counted.withColumns({c: F.col(f"__counts.{c}") for c in COUNTS}).drop("__counts").withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words)
            | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")),
            "excess": times_limit("n_symbols", "n_words", rules.max_symbol_percent)
            + times_limit("n_dup_lines", "n_lines", rules.max_dup_line_percent),
        }
    )


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, those that fail any rule, and their share shrunk by a beta prior.

    The prior's mean and weight follow from the mean and the variance of the
    hosts' raw rates. Where they vary no more than chance would have it, or
    there is one host, the prior counts as much as all documents of a mean
    host."""
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum((F.col("base_failed") | (F.col("excess") > 0)).cast("long")).alias("n_failed"),
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        F.avg(rate).alias("mean"),
        (F.var_pop(rate) - F.avg(rate * (1 - rate) / F.col("n_docs"))).alias("spread"),
        F.avg("n_docs").alias("typical"),
    ).select(
        "mean",
        F.when(F.col("spread") > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(0.0)))
        .otherwise(F.col("typical"))
        .alias("weight"),
    )
    # One row against the hosts, not rows against rows.
    return hosts.join(F.broadcast(prior)).select(
        "host",
        "n_docs",
        "n_failed",
        ((F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))).alias("host_rate"),
    )


def with_verdicts(judged: DataFrame, hosts: DataFrame, rules: QualityRules = QualityRules(), host: str = "source") -> DataFrame:
    """Join the hosts' rates back to the documents and add ``kept``.

    The table of hosts has one row per host. Spark broadcasts it when its
    measured size allows; otherwise it shuffles both sides and splits hot
    hosts."""
    named = hosts.select(F.col("host").alias("__host"), "host_rate")
    joined = judged.drop("host_rate").join(named, F.col(host).eqNullSafe(F.col("__host")), "left").drop("__host")
    # Every excess is above 1, so from max_host_rate on any of them rejects.
    weighed = F.col("excess") * (1 + F.col("host_rate"))
    return joined.withColumn("kept", ~F.col("base_failed") & (weighed <= 1 + rules.max_host_rate))
