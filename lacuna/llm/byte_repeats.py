"""Removing byte strings that occur more than once in the corpus, by sorted suffixes.

A byte goes when a string of 200 bytes that covers it also starts anywhere
else. Two such strings are equal exactly when, cut at their anchor (see
``anchors``), the parts behind it agree and the parts before it agree read
backwards. So only suffixes that start at anchors are sorted.

Each task sorts the suffixes that it has for a shard and sends them as a
front-coded run: every suffix without the prefix that it shares with the one
before. The shard merges its runs with a loser tree that remembers how much
each waiting suffix shares with the last one out. A longer shared prefix
wins without looking at a byte, and ties are compared from the known prefix
on. The merge gives the order with all common-prefix lengths, from which
equal strings follow for every distance to the anchor.

Strings are judged on the input. Defined cases: null text is an empty text;
shorter texts stay; repeated rows repeat each other; overlapping
occurrences in one text count; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.anchors import Windows
from lacuna.llm.batches import small, with_computed
from lacuna.llm.repeats import compared, merged, occurrences, repeated, spans

#: Slices of one anchor that a shard takes; more are compared string by string.
HOT = 5000
#: Slices of a shard, of about 300 bytes each.
SHARD_SLICES = 30_000

_ENTRY = ["anchor", "slice", "shift", "windows"]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    most = min(len(a), len(b))
    if a[known:most] == b[known:most]:
        return most
    low, high = known, most
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted suffixes as shared prefix length and the rest of each."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(suffixes, suffixes[1:]))][: len(suffixes)]
    return shared, [s[n:] for s, n in zip(suffixes, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """All suffixes of front-coded runs in order: (prefix shared with the one before, run, place in it, suffix)."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [rest[0] if rest else None for _, rest in runs] + [None] * (size - len(runs))
    place, shared = [0] * size, [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); ``shared`` of the loser becomes its common prefix with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(heads[a], heads[b], shared[a])
        winner, loser = (a, b) if heads[a][n:] <= heads[b][n:] else (b, a)
        shared[loser] = n
        return winner, loser

    losers = [0] * size
    level = list(range(size))
    while len(level) > 1:
        played = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        for i, (_, loser) in enumerate(played):
            losers[len(played) + i] = loser
        level = [winner for winner, _ in played]
    winner = level[0]
    while heads[winner] is not None:
        out = heads[winner]
        yield shared[winner], winner, place[winner], out
        place[winner] += 1
        lengths, rests = runs[winner]
        if place[winner] < len(rests):
            shared[winner] = lengths[place[winner]]
            heads[winner] = out[: shared[winner]] + rests[place[winner]]
        else:
            heads[winner] = None
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def equal_strings(shared: np.ndarray, befores: list[bytes], windows: np.ndarray, window: int) -> np.ndarray:
    """For suffixes in order, which strings of ``window`` bytes around their anchors occur twice.

    ``shared`` is each suffix's common prefix with the one before, ``befores``
    the bytes before each anchor, backwards. Column t of the result is the
    string that starts t bytes into the slice."""
    order = sorted(range(len(befores)), key=befores.__getitem__)
    shared_before = np.array([0, *(common_prefix(befores[a], befores[b]) for a, b in zip(order, order[1:]))][: len(order)])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    at = np.array([len(b) for b in befores], np.int64)
    twice = np.zeros((len(befores), int(windows.max(initial=0))), bool)
    for back in range(int(at.max(initial=-1)) + 1):
        active = np.flatnonzero((at >= back) & (at - back < windows))
        # Those that agree far enough, behind the anchor and before it, have equal numbers.
        behind = np.cumsum(shared < window - back)[active]
        before = np.cumsum(shared_before < back)[rank[active]]
        _, group, count = np.unique(behind * (len(at) + 1) + before, return_inverse=True, return_counts=True)
        again = active[count[group] > 1]
        twice[again, at[again] - back] = True
    return twice


def find_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Documents (``key``, ``text``) that may have repeated strings, with the ``spans`` of bytes to remove."""
    spec = Windows("byte", window, min(32, window))
    keyed = docs.where(F.octet_length("text") >= window).select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    again = repeated(occurrences(keyed, spec), F.count(F.lit(1)) > 1)
    found = compared(again, keyed, spec, HOT)
    shards = max(1, found.n_slices // SHARD_SLICES)

    run_type = pa.schema(
        [("shard", pa.int64()), ("shared", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())), ("befores", pa.list_(pa.binary()))]
        + [(c, pa.list_(pa.int64())) for c in _ENTRY]
    )

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 5000):
            by_shard: dict[int, list[tuple]] = {}
            for shard, at, piece, *entry in zip(*(batch.column(c).to_pylist() for c in ["shard", "at", "piece", *_ENTRY]), strict=True):
                by_shard.setdefault(shard, []).append((piece[at:], piece[:at][::-1], *entry))
            runs = []
            for shard, held in by_shard.items():
                suffixes, befores, *entries = zip(*sorted(held), strict=True)
                shared, rests = front_coded(list(suffixes))
                runs.append({"shard": shard, "shared": shared, "rests": rests, "befores": befores, **dict(zip(_ENTRY, entries, strict=True))})
            yield pa.RecordBatch.from_pylist(runs, run_type)

    def merge(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [r for batch in shard for r in batch.to_pylist()]
        order = [(n, run, i) for n, run, i, _ in merge_runs([(r["shared"], r["rests"]) for r in runs])]

        def column(name: str) -> list:
            return [runs[run][name][i] for _, run, i in order]

        twice = equal_strings(np.array([n for n, *_ in order]), column("befores"), np.array(column("windows")), window)
        edges = np.diff(np.pad(twice, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        anchor, piece, shift = (np.array(column(c), np.int64)[row] for c in ("anchor", "slice", "shift"))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, piece, shift + low, shift + end - 1)], ["anchor", "slice", "low", "high"])

    kinds = ", ".join(["shard bigint, shared array<int>, rests array<binary>, befores array<binary>", *(f"{c} array<bigint>" for c in _ENTRY)])
    answers = (
        found.slices.withColumn("shard", F.pmod("anchor", F.lit(shards)))
        .mapInArrow(sort_runs, kinds)
        .groupBy("shard")
        .applyInArrow(merge, "anchor bigint, slice bigint, low bigint, high bigint")
    )
    settled = found.distinct.select("anchor", "slice", (F.col("copies") > 1).alias("whole"))
    return found.texts.join(spans(again, settled, found.everywhere(answers, F.lit(True)), spec, F.lit(True)), "key")


def without_spans(text: str, found: list[dict]) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs, and the bytes that stay."""
    raw, gone = text.encode("utf-8", "surrogatepass"), merged(found)
    edges = [0, *(x for span in gone for x in span), len(raw)]
    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return len(raw) - len(kept), len(gone), kept


def repeat_digests(docs: DataFrame, window: int = 200) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and the hash of the bytes that stay."""

    def prepare():
        def digest(texts: list[str], found: list[list[dict]]) -> list[tuple]:
            kept = (without_spans(t, s) for t, s in zip(texts, found, strict=True))
            return [(n, runs, sha256(raw).hexdigest()) for n, runs, raw in kept]

        return digest

    added = "removed bigint, runs bigint, rest string"
    changed = with_computed(find_repeats(docs, window), ["text", "spans"], added, prepare, drop=("text", "spans", "doc_id"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("key"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("all"),
    )
    return whole.join(changed.dropDuplicates(["key"]), "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest", "all").alias("kept_sha256"),
    )
