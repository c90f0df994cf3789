"""Bootstrap replicates of ranking metrics, and their summaries.

A resample of n rows with replacement only matters by how often each score is
drawn for each class. Rows are therefore counted per distinct score first, and
the scores of a group are cut into parts of bounded size. How many draws fall
on each part and class follows from the parts' totals alone, so every task
finds for itself what the parts above its own hold; it then deals its share of
the draws among its scores and sends on one partial sum per replicate.

What is shuffled is each distinct score, at most once per block of replicates, and one
row per part and replicate; never a row per draw. Draws are keyed by seed,
group, replicate and part, so a repeated task gives the same numbers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.columns import col
from lacuna.operators.metrics import score_counts
from lacuna.session import materialize, ship_package

#: Distinct scores that one task holds, about 10 MB with its working arrays.
PART_SCORES = 100_000
#: Bounds the table of part totals, which every task gets (16 bytes a part and group). Larger groups have larger parts.
MOST_PARTS = 1 << 14
#: Replicates are dealt in up to this many blocks, so that few parts still fill many tasks.
BLOCKS = 8
#: Tasks to aim for. With more parts than that, a part's replicates stay in one block and its scores are shuffled once.
TASKS = 256
MOST_TASKS = 4096


def _in_parts(counts: DataFrame, g: list[str], part_scores: int) -> DataFrame:
    """``counts`` with ``part``: 0 for a group's highest scores, and so on, in parts of nearly equal size."""
    largest = counts.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
    parts = min(MOST_PARTS, max(1, math.ceil(largest / part_scores)))
    if parts == 1:
        return counts.withColumn("part", F.lit(0))
    shares = [i / parts for i in range(1, parts)]
    bounds = counts.groupBy(*g).agg(F.percentile_approx("score", shares, max(10_000, 10 * parts)).alias("__bounds"))
    above = F.size(F.filter("__bounds", lambda b: b >= F.col("score")))
    return counts.join(bounds, g).withColumn("part", above).drop("__bounds")


def _deal(rng: np.random.Generator, draws: int, weights: np.ndarray) -> np.ndarray:
    """``draws`` dealt at random in proportion to ``weights``; nothing goes where the weight is 0."""
    out, some = np.zeros(len(weights)), np.flatnonzero(weights)
    if draws:
        out[some] = rng.multinomial(draws, weights[some] / weights.sum())
    return out


#: From this many scores on, with up to so many rows each, rows are drawn one by one, which is faster than a count for each score.
MANY_SCORES = 10_000
ROWS_PER_SCORE = 4


def _dealer(weights: np.ndarray, many: int = MANY_SCORES) -> Callable[[np.random.Generator, int], np.ndarray]:
    """``_deal`` for many calls with the same whole ``weights``."""
    rows = int(weights.sum())
    if len(weights) < many or rows > ROWS_PER_SCORE * len(weights):
        return lambda rng, draws: _deal(rng, draws, weights)
    places = np.repeat(np.arange(len(weights)), weights.astype(int))
    return lambda rng, draws: np.bincount(places[rng.integers(0, rows, draws)] if draws else places[:0], minlength=len(weights)).astype(float)


def resample_metrics(
    counts: DataFrame, group_cols: Sequence[str], replicates: int, seed: int, part_scores: int = PART_SCORES
) -> DataFrame:
    """Per group and replicate ``bootstrap`` of the rows behind ``counts`` (as from
    ``score_counts``, stored): AUROC and average precision of the resample, as ``ranking_metrics`` defines them; null where a class is absent."""
    ship_package()
    g = list(group_cols)
    counts = materialize(_in_parts(counts, g, part_scores).withColumn("__id", F.xxhash64(F.lit(seed), *map(col, g))))
    found = defaultdict(dict)
    for r in counts.groupBy("__id", "part").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).collect():
        found[r["__id"]][r["part"]] = (r["pos"], r["neg"])
    # Per group one row of positives and one of negatives, a column for each part.
    totals = {i: np.array([by_part.get(p, (0.0, 0.0)) for p in range(max(by_part) + 1)]).T for i, by_part in found.items()}
    parts = sum(map(len, found.values()))
    blocks = min(BLOCKS, replicates, max(1, math.ceil(TASKS / max(1, parts))))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema.fields if f.name in g)

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("score", ascending=False)
        group, part, block = (int(cells[c].iloc[0]) for c in ("__id", "part", "__block"))
        deal_pos, deal_neg, sizes = _dealer(cells["pos"].to_numpy()), _dealer(cells["neg"].to_numpy()), totals[group]
        out = []
        for b in range(block, replicates, blocks):
            own = (group & (1 << 64) - 1, b)
            # All tasks of a group and replicate deal its draws among parts and classes alike.
            drawn = _deal(np.random.default_rng(own), int(sizes.sum()), sizes.ravel()).reshape(sizes.shape)
            rng = np.random.default_rng((*own, part + 1))
            p, n = deal_pos(rng, int(drawn[0, part])), deal_neg(rng, int(drawn[1, part]))
            tp, fp = drawn[0, :part].sum() + np.cumsum(p), drawn[1, :part].sum() + np.cumsum(n)
            precise = float(np.sum(p * tp / np.maximum(tp + fp, 1.0)))
            out.append((b, *drawn.sum(axis=1), float(np.sum(n * (2 * tp - p))), precise))
        result = pd.DataFrame(out, columns=["bootstrap", "P", "N", "won", "precise"])
        for i, c in enumerate(g):
            result.insert(i, c, [cells[c].iloc[0]] * len(result))
        return result

    # The work lies in the replicates, not in the bytes, so the number of tasks is given.
    place = ["__id", "part", "__block"]
    sums = (
        counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("__block"))
        .repartition(max(1, min(MOST_TASKS, parts * blocks)), *place)
        .groupBy(*place)
        .applyInPandas(run, f"{kinds}{', ' if g else ''}bootstrap int, P double, N double, won double, precise double")
    )
    return sums.groupBy(*g, "bootstrap").agg(
        F.try_divide(F.sum("won"), 2.0 * F.first("P") * F.first("N")).alias("auroc"),
        F.try_divide(F.sum("precise"), F.first("P")).alias("average_precision"),
    )


def bootstrap_metrics(
    rows: DataFrame, group_cols: Sequence[str], replicates: int = 1000, seed: int = 42, part_scores: int = PART_SCORES
) -> DataFrame:
    """Per group and kept replicate: AUROC and average precision of the
    resample. Replicates with one class only are skipped and the rest are
    numbered from 0 without gaps."""
    return bootstrap_counted(materialize(score_counts(rows, group_cols)), group_cols, replicates, seed, part_scores)


def bootstrap_counted(
    counts: DataFrame, group_cols: Sequence[str], replicates: int = 1000, seed: int = 42, part_scores: int = PART_SCORES
) -> DataFrame:
    """``bootstrap_metrics`` of rows that ``score_counts`` has counted, stored by the caller."""
    g = list(group_cols)
    per = resample_metrics(counts, g, replicates, seed, part_scores).filter(F.col("auroc").isNotNull())
    order = Window.partitionBy(*g).orderBy("bootstrap")
    return per.select(
        *g,
        (F.row_number().over(order) - 1).cast("int").alias("bootstrap_fold"),
        "auroc",
        F.col("average_precision").alias("auprc"),
    )


def bootstrap_summary(reps: DataFrame, group_cols: Sequence[str], metrics: Sequence[str] = ("auroc", "auprc")) -> DataFrame:
    """Per group and metric: mean, sample std and the 2.5th / 97.5th percentiles."""
    g = list(group_cols)
    long = reps.select(
        *g, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m")
    ).select(*g, "m.metric", "m.value")
    return long.groupBy(*g, "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.percentile("value", F.lit(0.025)).alias("p025"),
        F.percentile("value", F.lit(0.975)).alias("p975"),
    )
