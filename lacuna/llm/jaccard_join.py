"""Documents whose sets of word shingles overlap, as classes of linked documents.

Two sets link when their Jaccard similarity reaches a threshold. The join is
exact and rests on three relations between sets:

- Equal sets are one set.
- Shingles have one order for all sets, rare ones first. Sets that link share
  a shingle among the first few of each, and its positions bound what they
  can share at most. So only those few are indexed, and pairs are skipped by
  position.
- In each list of the index, the set where the shingle comes earliest has the
  least of its own; it is the list's pivot. All others are compared with it.
  Sets that link to it are in its class, and pairs among them need no look.
  For the pairs that remain, the distances to the pivot bound their own
  distance (Jaccard distance is a metric), and only those within the bound
  are compared.

Each set also has a parity mark: one bit for each of many cells, telling
whether the cell has an odd number of the set's shingles. Two sets differ in at
least as many shingles as their marks in bits, so most pairs that don't link
are known by their marks, and their texts stay where they are.

How rare a shingle is, is read from a table of counts in which shingles share
cells. The table grows with the texts up to a bounded size. How many shingles
share a cell can only change the order, not the result.

Defined cases: null text and text without words have an empty set, which
links with nothing; a text with fewer words than a shingle is one shingle;
repeated rows are in one class; a null doc_id names a class only if it has no
other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.anchors import CHUNK, Hasher
from lacuna.llm.batches import small
from lacuna.llm.components import component_labels
from lacuna.llm.tables import one_row_of_each, rows_of_keys, written

#: Fewest and most cells of the table of counts, bytes of text for one cell, and the parts in which tasks send it.
FEWEST_CELLS, MOST_CELLS, BYTES_A_CELL, PARTS = 1 << 16, 1 << 24, 500, 32
#: Bits of a parity mark.
MARK_BITS = 1024


@dataclass(frozen=True)
class Similar:
    """``shingle`` words in a row; ``percent`` is the least Jaccard similarity."""

    shingle: int = 4
    percent: int = 85

    def prefix(self, n: int) -> int:
        """How many shingles of a set of ``n`` are indexed."""
        return n + 1 + -self.percent * n // 100 if n else 0


def shingle_sets(texts: list[str | None], shingle: int, hashes: Hasher) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    out, held, size = [], [], 0

    def hashed() -> Iterator[np.ndarray]:
        raw = b"\n".join(held)
        buffer = np.frombuffer(raw, np.uint8)
        stops = np.append(np.flatnonzero((buffer == 32) | (buffer == 10)), len(raw))
        starts = np.concatenate([[0], stops[:-1] + 1])
        hashes.read(raw)
        at = 0
        for t in held:
            n = t.count(b" ") + 1
            k = min(n, shingle)
            yield np.unique(hashes.of(starts[at : at + n - k + 1], stops[at + k - 1 : at + n])) if t else np.zeros(0, np.uint64)
            at += n

    for t in texts:
        held.append(b" ".join(t.encode("utf-8", "surrogatepass").lower().split()) if t else b"")
        size += len(held[-1])
        if size > CHUNK:
            out += hashed()
            held, size = [], 0
    return [*out, *hashed()] if held else out


def n_cells(texts: DataFrame) -> int:
    """Cells for the table of counts: a power of two, in proportion to all text."""
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    return max(FEWEST_CELLS, min(MOST_CELLS, 1 << (size // BYTES_A_CELL).bit_length()))


def count_cells(texts: DataFrame, shingle: int) -> np.ndarray:
    """About how many documents have each shingle, by the hash's low bits; 65,535 means that or more."""
    cells = n_cells(texts)

    def packed(counts: np.ndarray) -> bytes:
        return np.minimum(counts, 65_535).astype(np.uint16).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hasher = np.zeros(cells, np.int32), Hasher()
        for batch in small(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text").to_pylist(), shingle, hasher)])
            np.add.at(total, (found % np.uint64(cells)).astype(np.int64), 1)
        parts = total.reshape(PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(map(packed, parts))], ["part", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint16).astype(np.int64) for c in part.column("counts").to_pylist())
        return pa.table({"part": part.column("part")[:1], "counts": pa.array([packed(total)])})

    kind = "part int, counts binary"
    # One row per part, whatever the number of documents.
    rows = texts.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect()
    counts = np.zeros((PARTS, cells // PARTS), np.uint16)
    for r in rows:
        counts[r["part"]] = np.frombuffer(r["counts"], np.uint16)
    return counts.ravel()


def parity_mark(shingles: np.ndarray) -> np.ndarray:
    """For each cell, whether it has an odd number of the shingles; as longs."""
    cells = (shingles >> np.uint64(40)) % np.uint64(MARK_BITS)
    return np.packbits(np.bincount(cells.astype(np.int64), minlength=MARK_BITS) & 1).view(np.int64)


def indexed_sets(keyed: DataFrame, rules: Similar) -> DataFrame:
    """Per text: ``size`` of its set, ``set`` (a hash of the whole set), its parity ``mark``, and ``first``, its rarest shingles in order."""
    counts = keyed.sparkSession.sparkContext.broadcast(count_cells(keyed, rules.shingle))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, hasher = counts.value, Hasher()
        for batch in small(batches):
            sizes, sets, marks, firsts = [], [], [], []
            for s in shingle_sets(batch.column("text").to_pylist(), rules.shingle, hasher):
                order = np.lexsort((s, common[s % np.uint64(len(common))]))[: rules.prefix(len(s))]
                sizes.append(len(s))
                sets.append(int((s * (s >> np.uint64(17) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
                marks.append(parity_mark(s))
                firsts.append(s[order].view(np.int64))
            longs = pa.list_(pa.int64())
            computed = [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(marks, longs), pa.array(firsts, longs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"), *computed], ["key", "doc_id", "size", "set", "mark", "first"]
            )

    kind = "key bigint, doc_id bigint, size bigint, set bigint, mark array<bigint>, first array<bigint>"
    return keyed.select("key", "doc_id", "text").mapInArrow(index, kind)


def can_link(x: str, y: str, rules: Similar) -> Column:
    """Whether sizes and positions (``x.size``, ``x.pos``) leave room for a link."""
    size, pos = (F.col(f"{x}.size"), F.col(f"{y}.size")), (F.col(f"{x}.pos"), F.col(f"{y}.pos"))
    most = F.least(size[0] - pos[0], size[1] - pos[1])
    return (100 + rules.percent) * most >= rules.percent * (size[0] + size[1])


def marks_leave_room(x: str, y: str, rules: Similar) -> Column:
    """Whether sizes and parity marks (``x.size``, ``x.mark``) leave room for a link."""
    # One term for each long, which is compiled; array functions are not.
    differ = sum(F.bit_count(F.get(f"{x}.mark", F.lit(k)).bitwiseXOR(F.get(f"{y}.mark", F.lit(k)))) for k in range(MARK_BITS // 64))
    return (100 + rules.percent) * differ <= (100 - rules.percent) * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def without_far_pairs(pairs: DataFrame, sets: DataFrame, rules: Similar) -> DataFrame:
    """The pairs ``a`` and ``b`` whose marks leave room for a link."""
    marked = sets.select("set", "size", "mark")
    both = pairs.join(marked.alias("x"), F.col("a") == F.col("x.set")).join(marked.alias("y"), F.col("b") == F.col("y.set"))
    return both.where(marks_leave_room("x", "y", rules)).select("a", "b")


def compare(pairs: DataFrame, sets: DataFrame, keyed: DataFrame, rules: Similar) -> DataFrame:
    """Pairs of sets ``a`` and ``b`` with ``shared`` and ``all``, the sizes of intersection and union; pairs far apart are left out.

    Only texts of these sets are read again; ``sets`` has the key of one for each."""
    pairs = written(without_far_pairs(pairs, sets, rules))
    held = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = written(sets.select("key", "set").join(held, "set"))
    texts = written(rows_of_keys(keyed, wanted).join(wanted, "key").select("set", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in small(batches, 200):
            one, other = (shingle_sets(batch.column(c).to_pylist(), rules.shingle, hasher) for c in ("one", "other"))
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other, strict=True)]
            union = [len(x) + len(y) - n for x, y, n in zip(one, other, shared, strict=True)]
            columns = [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(union, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "shared", "all"])

    one, other = texts.alias("one"), texts.alias("other")
    both = (
        pairs.join(one, F.col("a") == F.col("one.set"))
        .join(other, F.col("b") == F.col("other.set"))
        .select("a", "b", F.col("one.text").alias("one"), F.col("other.text").alias("other"))
    )
    # Repeated rows bring a set more than once.
    return both.mapInArrow(count, "a bigint, b bigint, shared bigint, all bigint").distinct()


def linked_classes(docs: DataFrame, rules: Similar = Similar()) -> DataFrame:
    """Per document: ``key``, ``doc_id``, ``n_shingles``, ``component_id``, the smallest doc_id of its class, and ``label``, which tells classes with words apart."""
    keyed = keyed_texts(docs)
    members = written(indexed_sets(keyed, rules))
    sets = distinct_sets(members)
    places = rows_of_keys(members, sets).select("set", "size", F.posexplode("first").alias("pos", "list"))
    often = places.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return classes_by_lists(keyed, members, sets, written(places.join(often, "list")), rules)


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def distinct_sets(members: DataFrame, *others: str) -> DataFrame:
    """Every ``set`` once, with its size, mark and ``others``, and the key of a document that has it."""
    rest = [F.any_value(c).alias(c) for c in ("size", "mark", *others)]
    return written(members.where("size > 0").groupBy("set").agg(F.min("key").alias("key"), *rest))


def classes_by_lists(keyed: DataFrame, members: DataFrame, sets: DataFrame, lists: DataFrame, rules: Similar) -> DataFrame:
    """The result of ``linked_classes``, if any two sets that link meet in one of the ``lists``.

    ``lists`` has ``list``, its number ``n`` of sets, and for each the ``set``,
    its ``size`` and ``pos``, how many of its shingles can't be shared with the
    others of the list."""
    # Every set against the pivots of its lists.
    pivots = lists.groupBy("list").agg(F.min(F.struct("pos", "set", "size")).alias("p"))
    entry = F.struct("set", "size", "pos")
    near = lists.select("list", entry.alias("x")).join(pivots, "list").where("x.set <> p.set")
    stars = near.where(can_link("x", "p", rules)).select(F.col("p.set").alias("a"), F.col("x.set").alias("b")).distinct()
    compared = written(compare(stars, sets, keyed, rules))
    link = 100 * F.col("shared") >= rules.percent * F.col("all")
    labels = written(component_labels(compared.where(link)))

    # Pairs in a list that are not in one class yet: those outside the list's largest class against all.
    # The pivot has met all others, so only lists of three and more have such pairs.
    away = compared.select(F.col("a").alias("pivot"), F.col("b").alias("set"), (1 - F.col("shared") / F.col("all")).alias("away"))
    marked = (
        lists.where("n > 2")
        .join(pivots.select("list", F.col("p.set").alias("pivot")), "list")
        .where("set <> pivot")
        .join(labels.withColumnRenamed("node", "set"), "set", "left")
        .withColumn("label", F.coalesce("label", "set"))
        .join(away, ["pivot", "set"], "left")
    )
    classes = marked.groupBy("list", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = classes.groupBy("list").agg(F.max(F.struct("n", "label")).alias("most"), F.count(F.lit(1)).alias("n")).where("n > 1")
    open_lists = written(
        marked.join(mixed.select("list", F.col("most.label").alias("main")), "list")
        .join(sets.select("set", "mark"), "set")
        .select("list", "main", F.struct("set", "size", "pos", "label", "away", "mark").alias("x"))
    )
    rest = (
        open_lists.where("x.label <> main")
        .join(open_lists.select("list", F.col("x").alias("y")), "list")
        .where("x.label <> y.label")
        .where(can_link("x", "y", rules))
        .where(marks_leave_room("x", "y", rules))
        .where(F.coalesce(F.abs(F.col("x.away") - F.col("y.away")) <= 1 - rules.percent / 100 + 1e-9, F.lit(True)))
        .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"))
        .distinct()
    )
    more = compare(rest, sets, keyed, rules).where(link)
    ties = labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more.select("a", "b"))
    final = component_labels(ties)
    named = members.join(final.withColumnRenamed("node", "set"), "set", "left").withColumn("label", F.coalesce("label", "set"))
    named = written(named.select("key", "doc_id", "size", "label"))
    smallest = named.where("size > 0").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "label", "left").select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
        "label",
    )


def one_of_each_class(docs: DataFrame, rules: Similar = Similar()) -> DataFrame:
    """One row of ``docs`` for each class: that of the smallest doc_id, null last, and then of the smallest key.

    Texts without words link with nothing; only rows that repeat doc_id and text are one."""
    in_class = F.when(F.col("n_shingles") > 0, F.col("label"))
    rows = linked_classes(docs, rules).groupBy(in_class.alias("label"), "key", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "n")).alias("first")
    chosen = rows.groupBy("label", F.when(F.col("label").isNull(), F.col("key"))).agg(first)
    keys = written(chosen.select(F.col("first.key").alias("__key"), F.col("first.n").alias("__n")))
    return one_row_of_each(docs.withColumn("__key", F.xxhash64("doc_id", "text")), keys).select(*docs.columns)
