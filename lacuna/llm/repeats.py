"""Where texts repeat each other: the Spark steps that two operators share.

1. ``occurrences``: every text's slices (see ``anchors``), a few dozen bytes each.
2. ``repeated``: those whose anchor occurs again. All others are settled.
3. ``compared``: equal slices become one row. Anchors with one distinct slice
   are settled too; the text of the others is fetched for comparison.
4. ``spans``: what the comparison found, back at each occurrence.

The anchor of a passage that very many texts share has a slice for every
context the passage stands in. Of such an anchor's slices, every window is
hashed, and only two places of each distinct window are compared: the first
and the last by document. What is found there holds for all of its places.
So what a task compares grows with the passage, not with those who share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.anchors import CHUNK, Hasher, Windows, slices_of
from lacuna.llm.batches import small
from lacuna.llm.tables import rows_of_keys, written

#: Longer texts are hashed in overlapping pieces.
LONG = 1 << 22
_FIELDS = ("start", "n", "at", "anchor", "slice")


def pieces(raw: bytes, spec: Windows) -> Iterator[tuple[int, bytes]]:
    """A text in pieces that share no window and miss none, with the first unit of each."""
    if len(raw) <= LONG:
        yield 0, raw
    else:
        words = raw.split() if spec.unit == "word" else None
        total = len(words or raw)
        step = LONG if words is None else LONG // 8
        for i in range(0, max(1, total - spec.window + 1), step):
            yield i, spec.cut(raw, words, i, min(step, total - spec.window + 1 - i))


def occurrences(keyed: DataFrame, spec: Windows) -> DataFrame:
    """The slices of all texts: ``key``, ``doc_id`` and what ``slices_of`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed(held: list[tuple]) -> pa.RecordBatch:
            found = slices_of([raw for *_, raw in held], spec, hasher)
            own = found["text"]
            key, doc, offset = (np.array(c, dtype=np.int64)[own] for c in list(zip(*held, strict=True))[:3])
            found["start"] = found["start"] + offset
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (key, doc, *(found[f].astype(np.int64) for f in _FIELDS))], names)

        hasher, held, size = Hasher(), [], 0
        for batch in small(batches):
            for key, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for offset, raw in pieces(spec.units(text), spec):
                    held.append((key, doc, offset, raw))
                    size += len(raw)
                    if size > CHUNK:
                        yield hashed(held)
                        held, size = [], 0
        if held:
            yield hashed(held)

    names = ["key", "doc_id", *_FIELDS]
    return keyed.select("key", "doc_id", "text").mapInArrow(run, ", ".join(f"{c} bigint" for c in names))


def repeated(found: DataFrame, twice: Column) -> DataFrame:
    """The occurrences whose anchor meets ``twice``, an aggregate over all of the anchor's."""
    # As a table of its own, so that Spark can split a hot anchor's rows in the join.
    anchors = written(found.groupBy("anchor").agg(twice.alias("twice")).where("twice").select("anchor"))
    return written(found.join(anchors, "anchor"))


def _hashed_windows(texts: DataFrame, slices: DataFrame, spec: Windows) -> DataFrame:
    """Each window of ``slices``: ``window`` (its hash), its slice and place there (``shift``), and ``doc_id``, ``key`` and ``start`` in the text."""
    names = ["window", "anchor", "slice", "shift", "doc_id", "key", "start"]
    wanted = slices.groupBy("first.key").agg(F.collect_list(F.struct("anchor", "slice", "first.start", "first.n")).alias("slices"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in small(batches):
            for key, doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "text", "slices")), strict=True):
                raw = spec.units(text)
                words = raw.split() if spec.unit == "word" else None
                for s in found:
                    piece = spec.cut(raw, words, s["start"], s["n"])
                    stops = np.arange(1, len(piece) + 1) if words is None else np.append(np.flatnonzero(np.frombuffer(piece, np.uint8) == 32), len(piece))
                    starts = np.append(0, stops[:-1] + (words is not None))
                    hasher.read(piece)
                    shift = np.arange(s["n"])
                    hashes = hasher.of(starts[: s["n"]], stops[spec.window - 1 :]).view(np.int64)
                    same = [np.full(s["n"], v, np.int64) for v in (s["anchor"], s["slice"], doc, key)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes, *same[:2], shift, *same[2:], s["start"] + shift)], names)

    return texts.join(wanted, "key").mapInArrow(run, ", ".join(f"{c} bigint" for c in names))


@dataclass(frozen=True)
class Compared:
    """What is settled, and what is to be compared with its text.

    ``distinct`` has all distinct slices with ``copies``, ``first_doc`` and
    ``rivals`` (distinct slices of the anchor), ``texts`` those they stand in.
    ``slices``, ``n_slices`` of them, are to be compared: ``shift`` and
    ``windows`` say which windows ``piece`` has, and equal ones have the same
    ``anchor``. Above a number of rivals there are single windows instead,
    with their hash as ``anchor`` and a ``shift`` of -1; ``windows`` has all
    places of these."""

    distinct: DataFrame
    texts: DataFrame
    slices: DataFrame
    n_slices: int
    windows: DataFrame

    def everywhere(self, answers: DataFrame, twice: Column) -> DataFrame:
        """``answers`` (anchor, slice, low, high), with those for single windows passed on to
        all places that meet ``twice``, which may use ``doc_id`` and ``first_doc``."""
        answers = written(answers)
        found = answers.where("low < 0").select(F.col("anchor").alias("window")).distinct()
        first = self.windows.groupBy("window").agg(F.min("doc_id").alias("first_doc")).join(found, "window")
        places = self.windows.join(first, "window").where(twice)
        return answers.where("low >= 0").union(places.select("anchor", "slice", "shift", "shift"))


def compared(again: DataFrame, keyed: DataFrame, spec: Windows, hot: int) -> Compared:
    """Find what must be compared; anchors with more than ``hot`` distinct slices are compared by window."""
    distinct = again.groupBy("anchor", "slice").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "key", "start", "n", "at")).alias("first")
    )
    rivals = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals"))
    distinct = written(
        distinct.join(rivals, "anchor").select("anchor", "slice", "copies", "rivals", F.col("first.doc_id").alias("first_doc"), "first")
    )
    texts = written(rows_of_keys(keyed.select("key", "doc_id", "text"), again))
    windows = written(_hashed_windows(texts, distinct.where(F.col("rivals") > hot), spec))
    place = F.struct("doc_id", "key", "start")
    ends = windows.groupBy("window").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    single = ends.select("window", F.explode(F.array("low", "high")).alias("p")).select(
        "p.key", F.col("window").alias("anchor"), F.lit(0).cast("long").alias("slice"), "p.start", *[F.lit(v).cast("long").alias(c) for c, v in (("n", 1), ("at", 0), ("shift", -1))]
    )
    several = distinct.where((F.col("rivals") > 1) & (F.col("rivals") <= hot)).select(
        "first.key", "anchor", "slice", "first.start", "first.n", "first.at", F.lit(0).cast("long").alias("shift")
    )
    entries = written(several.union(single))
    wanted = entries.groupBy("key").agg(F.collect_list(F.struct("anchor", "slice", "start", "n", "at", "shift")).alias("slices"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for doc, text, slices in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "slices")), strict=True):
                raw = spec.units(text)
                words = raw.split() if spec.unit == "word" else None
                for s in slices:
                    rows.append((s["anchor"], s["slice"], doc, s["at"], s["shift"], s["n"], spec.cut(raw, words, s["start"], s["n"])))
                    if len(rows) > 20_000:
                        yield pa.RecordBatch.from_pylist(named(rows), arrow)
                        rows = []
            yield pa.RecordBatch.from_pylist(named(rows), arrow)

    def named(rows: list[tuple]) -> list[dict]:
        return [dict(zip(arrow.names, r, strict=True)) for r in rows]

    numbers = ("anchor", "slice", "doc_id", "at", "shift", "windows")
    arrow = pa.schema([*((n, pa.int64()) for n in numbers), ("piece", pa.binary())])
    # ``texts`` meets its spans by the same key later, so that it is shuffled once for both joins.
    slices = texts.join(wanted, "key").mapInArrow(cut, ", ".join(f"{n} bigint" for n in numbers) + ", piece binary")
    return Compared(distinct, texts, slices, entries.count(), windows)


def spans(again: DataFrame, settled: DataFrame, answers: DataFrame, spec: Windows, same: Column) -> DataFrame:
    """Per ``key``, the covered stretches of units as ``spans`` (first, end), unmerged.

    ``settled`` has the slices (anchor, slice, first_doc, whole) of which all
    windows count at once where ``whole`` holds, or where ``same`` doesn't;
    ``answers`` has the windows ``low`` to ``high`` found in the others."""
    found = answers.groupBy("anchor", "slice").agg(F.collect_list(F.struct("low", "high")).alias("found"))
    judged = again.join(settled.join(found, ["anchor", "slice"], "left"), ["anchor", "slice"])
    parts = F.when(F.col("whole") | ~same, F.array(F.struct(F.lit(0).cast("long").alias("low"), (F.col("n") - 1).alias("high")))).otherwise(
        F.col("found")
    )
    return (
        judged.select("key", "start", F.explode(parts).alias("w"))
        .groupBy("key")
        .agg(
            F.collect_set(
                F.struct((F.col("start") + F.col("w.low")).alias("first"), (F.col("start") + F.col("w.high") + spec.window).alias("end"))
            ).alias("spans")
        )
    )


def merged(found: list[dict] | None) -> list[list[int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[list[int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in found or ()):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out
