"""A mix of sources by weight, as a schedule of equal blocks of words.

Targets: the sources share the words of the whole corpus by weight, but no
source gives more than a number of times its own size; what that cuts off is
shared among the others by weight again.

Schedule: slot i takes the point i * golden ratio (mod 1) and maps it through
the cumulative shares of the sources. Such points fill every stretch of the
unit interval evenly, so any run of slots holds each source close to its
share. The r-th slot of a source takes the r-th block of that source's
documents, which are shuffled by a keyed hash and laid end to end; a source
whose target is above its size is laid out again, pass after pass.

Only DataFrame functions run here. Documents are dealt by (source, range of
the shuffle), with as many ranges as the source's rows ask for, so a hot
source fills many tasks. The schedule depends on keys and sizes only: reruns
agree.

Defined cases: null text has no words and takes nothing; a null source is
the last source; repeated rows are documents of their own; if there are no
words at all, nothing is taken; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.running import with_running_total
from lacuna.llm.tables import one_row_of_each, written
from lacuna.llm.words import words_of

#: Fractional part of the golden ratio.
GOLDEN = 0.6180339887498949

#: Cells of the unit interval by which slots find their source.
GRID = 4096


@dataclass(frozen=True)
class MixRules:
    """``weights`` repeat over the sources in order; ``most_passes`` limits a
    source to that many times its size; ``block`` is the words of a slot, and
    ``chunk_docs`` about the documents of a source that one task lays out."""

    weights: tuple[int, ...] = (5, 2, 1)
    most_passes: int = 3
    block: int = 2048
    chunk_docs: int = 20_000
    seed: int = 17


def _source_key() -> Column:
    """The source as a value that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def source_targets(sized: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Per source: ``source_size``, ``n_docs`` and ``target`` words.

    With the sources in order of size over weight, those that hit their limit
    come first. A source is at its limit when the words left for it and all
    later ones, shared by weight, exceed the limit."""
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    # Windows over one row per source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = by_source.withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in rules.weights]), (place % len(rules.weights) + 1).cast("int"))
    ).withColumn("limit", rules.most_passes * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = weighted.withColumn("level", left / F.sum("weight").over(on)).withColumn(
        "open", F.col("limit") > F.col("level") * F.col("weight")
    )
    # The first source below its limit sets the level for all behind it.
    common = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(whole)
    return level.select(
        "source",
        "source_size",
        "n_docs",
        F.least(F.col("limit").cast("double"), F.coalesce(common["level"] * F.col("weight"), F.col("limit").cast("double"))).alias(
            "target"
        ),
    )


def laid_out(sized: DataFrame, targets: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Add to each document its source's key, size and target, and its ``start``
    in that source's shuffled line of words.

    ``sized`` has doc_id, source, size and text_hash."""
    named = targets.select(_source_key().alias("mix_key"), "source_size", "n_docs", "target")
    # The upper 32 bits of the shuffle key, as a share of their range.
    share = (F.shiftright("__key", 32) + (1 << 31)) / (1 << 32)
    placed = (
        sized.withColumn("mix_key", _source_key())
        .join(named, "mix_key")
        .withColumn("__key", F.xxhash64(F.lit(rules.seed), "doc_id", "text_hash"))
        .withColumn("__chunk", F.floor(share * F.ceil(F.col("n_docs") / rules.chunk_docs)))
    )
    order = ["__key", "doc_id", "text_hash"]
    return with_running_total(placed, "mix_key", "__chunk", order, F.col("size"), "start").drop("__key", "__chunk", "n_docs")


def passes(rules: MixRules) -> Column:
    """The passes in which the mix reaches a laid-out document, from 0."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(rules.most_passes - 1)),
        lambda p: (F.col("size") > 0) & (p * F.col("source_size") + F.col("start") < F.round("target")),
    )


def schedule(targets: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """The order of the mix: ``slot``, and the source (``mix_key``) and ``block`` it takes.

    Every block up to a source's target has one slot. Where the points give a
    source a few slots less than it has blocks, its last blocks follow at the
    end of the mix; slots beyond its target stay empty."""
    order = Window.orderBy("mix_key")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    high = F.sum("target").over(order)
    sources = targets.where("target > 0").select(
        _source_key().alias("mix_key"), "target", F.ceil(F.round("target") / rules.block).alias("n_blocks")
    )
    # Each source's stretch of the unit interval, in one row per grid cell it touches.
    shares = (
        sources.select("mix_key", "n_blocks", (high / F.sum("target").over(whole)).alias("high"))
        .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * GRID), F.floor(F.col("high") * GRID))))
    )
    words = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    n_points = int(words // rules.block) + 1
    points = targets.sparkSession.range(n_points).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1).alias("point"))
    slots = (
        points.withColumn("cell", F.floor(F.col("point") * GRID))
        .join(shares, "cell")
        .where("point >= low AND point < high")
        .select("mix_key", "slot", "n_blocks", F.floor(F.col("slot") / rules.chunk_docs).alias("__chunk"))
    )
    dealt = written(with_running_total(slots, "mix_key", "__chunk", ["slot"], F.lit(1), "block").drop("__chunk"))

    # One row per source, then one per block that has no slot yet.
    given = dealt.groupBy("mix_key").agg(F.count(F.lit(1)).alias("given"))
    short = (
        sources.join(given, "mix_key", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < n_blocks")
        .withColumn("last", F.sum(F.col("n_blocks") - F.col("given")).over(order))
        .withColumn("block", F.explode(F.sequence("given", F.col("n_blocks") - 1)))
    )
    ends = short.select("mix_key", (n_points + F.col("last") - F.col("n_blocks") + F.col("block")).alias("slot"), "block")
    return dealt.where("block < n_blocks").select("mix_key", "slot", "block").union(ends)


def mixed_words(sized: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Per document: its source's size and target, the words ``taken`` from it
    in scheduled blocks, and ``first_slot``, where the mix first meets it.

    The last block of a source ends where its target is reached."""
    targets = written(source_targets(sized, rules))
    line = laid_out(sized.where("size > 0"), targets, rules)
    # Documents without words have no place in the line, so repeated rows of them can't be told apart there.
    named = targets.select(_source_key().alias("mix_key"), "source_size", "target")
    wordless = sized.where("size = 0").withColumn("mix_key", _source_key()).join(named, "mix_key")
    nothing = [F.lit(0).cast("long").alias("taken"), F.lit(0).cast("long").alias("n_blocks"), F.lit(None).cast("long").alias("first_slot")]
    # One row per document and block that it reaches into; each has the words between both ends.
    spans = F.transform(
        passes(rules),
        lambda p: F.struct(
            (p * F.col("source_size") + F.col("start")).alias("low"),
            F.least(p * F.col("source_size") + F.col("start") + F.col("size"), F.round("target").cast("long")).alias("high"),
        ),
    )
    pieces = F.flatten(
        F.transform(
            spans,
            lambda s: F.transform(
                F.sequence(F.floor(s["low"] / rules.block), F.floor((s["high"] - 1) / rules.block)),
                lambda b: F.struct(
                    b.alias("block"),
                    (F.least(s["high"], (b + 1) * rules.block) - F.greatest(s["low"], b * rules.block)).alias("words"),
                ),
            ),
        )
    )
    kept = ["doc_id", "text_hash", "mix_key", "start", "size", "source_size", "target"]
    taken = line.select(*kept, F.explode_outer(pieces).alias("piece")).select(*kept, "piece.block", "piece.words")
    return (
        taken.join(schedule(targets, rules), ["mix_key", "block"], "left")
        .groupBy(*kept)
        .agg(
            F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("words"))), F.lit(0)).cast("long").alias("taken"),
            F.count("slot").alias("n_blocks"),
            F.min("slot").alias("first_slot"),
        )
        .drop("text_hash", "mix_key", "start")
        .union(wordless.select("doc_id", "size", "source_size", "target", *nothing))
    )


def sized_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``size`` in words, and a hash that tells texts of one key apart."""
    return docs.withColumns({"size": F.size(words_of(F.col(text))).cast("long"), "text_hash": F.xxhash64(text)})


def mixed_documents(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """The mix itself: every document as often as a scheduled block begins it, with its
    own columns and ``mix_at``, the word of the mix where it begins.

    The order of the mix is that of ``mix_at``. The last document of a source is
    given whole."""
    # The layout needs no texts; they are read again for the documents in the mix.
    row = F.xxhash64(*docs.columns)
    sized = written(sized_documents(docs.withColumn("__key", row)).select("doc_id", "source", "size", "text_hash", "__key"))
    targets = written(source_targets(sized, rules))
    line = laid_out(sized.withColumnRenamed("__key", "row"), targets, rules)
    begins = line.withColumn("pass", F.explode_outer(passes(rules))).withColumn("at", F.col("pass") * F.col("source_size") + F.col("start"))
    placed = begins.withColumn("block", F.floor(F.col("at") / rules.block)).join(schedule(targets, rules), ["mix_key", "block"], "left")
    # Equal rows share their places: one of them is read and stands for all.
    places = placed.groupBy(F.col("row").alias("__key")).agg(
        F.count_if(F.coalesce("pass", F.lit(0)) == 0).alias("__n"),
        F.collect_list(F.col("slot") * rules.block + F.col("at") % rules.block).alias("__places"),
    )
    mixed = one_row_of_each(docs.withColumn("__key", row), written(places.where(F.size("__places") > 0)))
    return mixed.select(*[c for c in docs.columns if c != "mix_at"], F.explode("__places").alias("mix_at"))
