"""Shards cut along a Hilbert curve over the metadata of documents.

Each metadata dimension is quantised to a few bits: numbers by quantiles of
all rows, names by a hash. The cell of a row has a position on the Hilbert
curve, along which neighbouring cells are close in every dimension. Rows are
sorted by that position and cut into runs of equal row counts, so each
shard's files span small ranges of all dimensions at once and readers can
skip shards by any of them.

Only DataFrame functions run here. Rows are dealt by ranges of (position,
text hash, key), which no single value can fill, so a hot source is spread
over as many tasks as its size asks for; equal texts of one cell stay
neighbours. Positions inside a range follow from row order, and only one
count per range is summed up, so no window runs over all rows.

Defined cases: null metadata has its own hash cell or counts as the lowest
number; rows that are equal in all columns are placed next to each other; an
empty table gives an empty result; added names replace columns of the same
name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.tables import written

_ROW_BITS = 33


def hilbert_positions(dims: int, bits: int) -> list[int]:
    """Curve position of every cell of a grid; cells count in row-major order.

    Goes from the coarsest bit of the coordinates to the finest. On each
    level the curve visits the corners of a cube in Gray-code order, and the
    rank of the corner is the next digit of the position. Inside a corner the
    curve is turned so that it enters where the last corner was left."""
    size, mask = 1 << bits, (1 << dims) - 1

    def turned(x: int, by: int) -> int:
        return (x >> by % dims | x << -by % dims) & mask

    def axis_of_step(rank: int) -> int:
        """Along which axis the corner of this rank is crossed: trailing ones of an odd number."""
        odd = rank if rank % 2 else max(rank - 1, 0)
        return ((odd ^ (odd + 1)).bit_length() - 1) % dims

    def position(cell: int) -> int:
        axes = [cell // size**k % size for k in range(dims)]
        at, entry, axis = 0, 0, 0
        for level in reversed(range(bits)):
            gray = turned(sum((a >> level & 1) << k for k, a in enumerate(axes)) ^ entry, axis + 1)
            rank = gray
            for k in range(1, dims):
                rank ^= gray >> k
            first = max(rank - 1, 0) & ~1
            entry ^= turned(first ^ first >> 1, -(axis + 1))
            axis = (axis + axis_of_step(rank) + 1) % dims
            at = at << dims | rank
        return at

    return [position(cell) for cell in range(size**dims)]


def with_curve_position(docs: DataFrame, names: list[str], numbers: list[str], bits: int = 4) -> DataFrame:
    """Add ``curve``, the position of each row's metadata cell."""
    dims, size = len(names) + len(numbers), 1 << bits
    if dims * bits > 16:
        raise ValueError("the grid may have at most 65,536 cells")
    steps = [k / size for k in range(1, size)]
    bounds = docs.select(*[F.percentile_approx(c, steps, 1000).alias(c) for c in numbers]).first() if numbers else {}
    cells: list[Column] = [F.pmod(F.xxhash64(F.col(c)), F.lit(size)) for c in names]
    for c in numbers:
        above = [F.when(F.col(c) > b, 1).otherwise(0) for b in bounds[c] or []]
        cells.append(sum(above, F.lit(0)))
    cell = sum((c * size**k for k, c in enumerate(cells)), F.lit(0))
    return docs.withColumn("curve", F.element_at(F.lit(hilbert_positions(dims, bits)), (cell + 1).cast("int")))


def cut_shards(docs: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """Sort by ``order`` and add ``shard`` and ``slot``.

    Shard sizes differ by one row at most; slots count from 0 without gaps.
    ``order`` should end in a key, so that ranges can be cut anywhere."""
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = written(
        docs.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    )
    part = F.shiftright("__at", _ROW_BITS)
    # One row per range of the shuffle.
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    whole = Window.orderBy("__part")
    starts = counts.select(
        "__part",
        (F.sum("__n").over(whole) - F.col("__n")).alias("__start"),
        F.sum("__n").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__rows"),
    )
    rank = F.col("__start") + F.col("__at").bitwiseAND((1 << _ROW_BITS) - 1)
    shard = F.call_function("div", (F.col("__rank") + 1) * shards - 1, F.col("__rows"))
    return (
        placed.withColumn("__part", part)
        .join(F.broadcast(starts), "__part")
        .withColumn("__rank", rank)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("__rank") - F.call_function("div", F.col("shard") * F.col("__rows"), F.lit(shards))).cast("long"))
        .drop("__part", "__at", "__start", "__rows", "__rank")
    )


def with_copies_together(placed: DataFrame, copies: str) -> DataFrame:
    """Rows that are equal in ``copies`` all get the lowest ``curve`` among them."""
    lowest = placed.groupBy(F.col(copies).alias("__copies")).agg(F.min("curve").alias("__curve"), F.count(F.lit(1)).alias("__n"))
    again = lowest.where("__n > 1").drop("__n")
    joined = placed.join(again, F.col(copies) == F.col("__copies"), "left")
    return joined.withColumn("curve", F.coalesce("__curve", "curve")).drop("__copies", "__curve")


def along_curve(
    docs: DataFrame, shards: int, names: list[str], numbers: list[str], ties: list[str], copies: str | None = None
) -> DataFrame:
    """Place every row on the curve over its metadata and cut ``shards`` runs.

    Rows equal in ``copies`` stay neighbours even if their metadata differ, so
    only a cut between two shards can part them."""
    placed = with_curve_position(docs, names, numbers)
    if copies is None:
        return cut_shards(placed, shards, ["curve", *ties])
    return cut_shards(with_copies_together(placed, copies), shards, ["curve", copies, *ties])
