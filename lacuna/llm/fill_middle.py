"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix. The output names
the parts with marks and puts the middle last, so that a model that reads
left to right sees both sides of the gap before it writes into it. Some
texts stay plain, and some have the suffix first.

The parts travel as pieces of bounded length, keyed by document and place in
the output. One shuffle brings a document's pieces together; a sort inside
the partition puts them in order (secondary sort), and they stream by one
after another, so no task ever holds a whole document. For the round trip
the marks are read back from the stream, the pieces are sorted again inside
their partition by their place in the original, and stream by once more.

Where a text is cut follows from a hash of its doc_id: reruns agree.

Defined cases: null text is empty; an empty text, and one that has a mark in
it, stays plain; a null doc_id hashes as no digits; repeated rows are sent
once by each task, counted, and get a row each; other columns, whatever their
names, don't matter; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import small

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: A document among the rows of a shuffle; repeated rows of one task are one.
KEY = ["doc_id", "text_hash", "task"]


@dataclass(frozen=True)
class MiddleRules:
    """``marks`` stand before prefix, middle and suffix. ``percent`` of all texts
    are rearranged, ``suffix_first_percent`` of those with the suffix first.
    ``seed`` changes all draws; a piece has at most ``piece_chars`` characters."""

    marks: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    percent: int = 90
    suffix_first_percent: int = 20
    seed: str = "1"
    piece_chars: int = 1 << 13


def output_parts(doc_id: int | None, text: str, rules: MiddleRules) -> tuple[str, list[tuple[str, int, int]]]:
    """The form of a text's output, and its parts in output order: mark, first and end character."""
    digits = sha256(f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, whether, which = (int(digits[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not text or whether % 100 >= rules.percent or any(m in text for m in rules.marks):
        return PLAIN, [("", 0, n)]
    low, high = sorted((one % (n + 1), other % (n + 1)))
    prefix, middle, suffix = zip(rules.marks, (0, low, high), (low, high, n), strict=True)
    if which % 100 < rules.suffix_first_percent:
        return SUFFIX_FIRST, [suffix, prefix, middle]
    return PREFIX_FIRST, [prefix, suffix, middle]


def batches_of(rows: Iterable[tuple], schema: pa.Schema, text_at: int, most_chars: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size, however long their texts are."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 100 + len(row[text_at] or "")
        if chars > most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def rows_mapped(df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], kind: str, text: str) -> DataFrame:
    """``work`` turns the stream of a partition's rows into rows of ``kind``, whose column ``text`` may be long."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out = StructType.fromDDL(kind)
    schema, text_at = to_arrow_schema(out), out.names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in small(batches, 100) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        return batches_of(work(rows), schema, text_at)

    return df.mapInArrow(run, out)


def output_pieces(docs: DataFrame, rules: MiddleRules = MiddleRules()) -> DataFrame:
    """All outputs in pieces: ``KEY``, ``copies`` (how many equal rows the task had
    in a row), ``form``, ``at`` (place in the output, from 0) and ``piece``.

    A document's pieces are neighbours and in order."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        task = TaskContext.get().partitionId()
        for (doc_id, text_hash, text), same in groupby(rows):
            copies, at = sum(1 for _ in same), 0
            form, parts = output_parts(doc_id, text, rules)
            for mark, first, end in parts:
                for k in range(first, max(end, first + 1), rules.piece_chars):
                    piece = text[k : min(k + rules.piece_chars, end)]
                    yield doc_id, text_hash, task, copies, form, at, mark + piece if k == first else piece
                    at += 1

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.coalesce("text", F.lit("")))
    kind = "doc_id bigint, text_hash bigint, task int, copies bigint, form string, at bigint, piece string"
    return rows_mapped(texts, cut, kind, "piece").repartition(*KEY).sortWithinPartitions(*KEY, "at")


def round_trips(pieces: DataFrame, rules: MiddleRules = MiddleRules()) -> DataFrame:
    """Per document: ``doc_id``, its characters ``n``, ``form``, ``prefix_chars``,
    ``middle_chars``, and the digests of its output and of the text restored from that.

    Takes ``output_pieces`` as they come; nothing is shuffled again."""
    places = {m: k for k, m in enumerate(rules.marks)}
    last = len(places)

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Pieces without marks, with their place in the original; a row about the whole output ends each document."""
        for key, own in groupby(rows, itemgetter(0, 1, 2)):
            digest, chars, place, seen, copies = sha256(), [0] * last, 0, -1, 0
            for *_, n, form, at, piece in own:
                if at == 0:
                    copies += n
                if at == seen:  # the same piece of a repeated row
                    continue
                seen = at
                digest.update(piece.encode("utf-8", "surrogatepass"))
                mark = next((m for m in places if piece.startswith(m)), None) if form != PLAIN else None
                if mark:
                    place, piece = places[mark], piece[len(mark) :]
                chars[place] += len(piece)
                yield *key, place, at, piece, None, None, None, None, None, None
            cuts = (None, None) if form == PLAIN else (chars[0], chars[1])
            yield *key, last, 0, None, copies, sum(chars), form, *cuts, digest.hexdigest()

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, *_), own in groupby(rows, itemgetter(0, 1, 2)):
            digest = sha256()
            for *_, place, _, piece, copies, n, form, prefix, middle, output in own:
                if place < last:
                    digest.update(piece.encode("utf-8", "surrogatepass"))
            for _ in range(copies):
                yield doc_id, n, form, prefix, middle, output, digest.hexdigest()

    found = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string"
    kind = f"doc_id bigint, text_hash bigint, task int, place int, at bigint, piece string, copies bigint, {found}"
    original = rows_mapped(pieces, read, kind, "piece").sortWithinPartitions(*KEY, "place", "at")
    return rows_mapped(original, restore, f"doc_id bigint, {found}, restored_sha256 string", "form")


def output_texts(pieces: DataFrame) -> DataFrame:
    """The outputs as whole texts: ``doc_id``, ``form`` and ``text``."""

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, *_), own in groupby(rows, itemgetter(0, 1, 2)):
            parts, copies = {}, 0
            for *_, n, form, at, piece in own:
                copies += n if at == 0 else 0
                parts[at] = piece
            text = "".join(parts.values())
            for _ in range(copies):
                yield doc_id, form, text

    return rows_mapped(pieces, join, "doc_id bigint, form string, text string", "text")
