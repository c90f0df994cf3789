"""Removing passages of words that an earlier document already has.

A word goes when it lies in a window of 50 words that also starts in a
document with a smaller doc_id. Candidates are found by content anchors
(``repeats``) and dealt into shards. Each shard streams its passages in order
of doc_id through a suffix automaton of those before: the longest match that
ends at a word says whether the window that ends there was seen earlier. So
each automaton stands next to the passages that can match it, and is as large
as its shard, not as the corpus.

Windows are judged on the input. Defined cases: null text has no words;
a null doc_id neither removes nor loses words; rows of equal doc_id don't
remove from each other; texts shorter than a window stay; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.anchors import Windows
from lacuna.llm.batches import with_computed
from lacuna.llm.repeats import compared, merged, occurrences, repeated, spans
from lacuna.llm.suffix_automaton import SuffixAutomaton
from lacuna.llm.words import words_of

#: Slices of one anchor that a shard takes; more are compared window by window.
HOT = 1000
#: Slices of a shard: its automaton holds about 70 words of each.
SHARD_SLICES = 3000


def earlier_windows(passages: list[tuple[int, int, int, int, bytes]], window: int) -> list[tuple[int, int, int, int]]:
    """Windows seen in an earlier document: (anchor, slice, low, high) for (anchor, slice, doc_id, shift, words)."""
    automaton, numbers, out = SuffixAutomaton(), {}, []
    for _, group in groupby(sorted(passages, key=lambda p: p[2]), key=lambda p: p[2]):
        held = []
        for anchor, piece, _, shift, words in group:
            sequence = [numbers.setdefault(w, len(numbers)) for w in words.split()]
            held.append(sequence)
            state, n, low = 0, 0, None
            for end, w in enumerate([*sequence, -1], 1):
                state, n = automaton.step(state, n, w)
                if n >= window:
                    low = end - window if low is None else low
                elif low is not None:
                    out.append((anchor, piece, shift + low, shift + end - 1 - window))
                    low = None
        for sequence in held:
            automaton.add(sequence)
    return out


def find_earlier_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents (``key``, ``doc_id``, ``text``) that may repeat an earlier one, with the ``spans`` of words that do."""
    spec = Windows("word", window, min(8, window))
    keyed = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= 2 * window - 1)).select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text"
    )
    again = repeated(occurrences(keyed, spec), F.min("doc_id") < F.max("doc_id"))
    found = compared(again, keyed, spec, HOT)
    shards = max(1, found.n_slices // SHARD_SLICES)

    def search(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in shard for r in zip(*(c.to_pylist() for c in b.columns[:5]), strict=True)]
        seen = list(zip(*earlier_windows(rows, window), strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in seen], ["anchor", "slice", "low", "high"])

    answers = (
        found.slices.select("anchor", "slice", "doc_id", "shift", "piece", F.pmod("anchor", F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(search, "anchor bigint, slice bigint, low bigint, high bigint")
    )
    settled = found.distinct.select("anchor", "slice", "first_doc", F.lit(False).alias("whole"))
    answers = found.everywhere(answers, F.col("doc_id") > F.col("first_doc"))
    return found.texts.join(spans(again, settled, answers, spec, F.col("doc_id") == F.col("first_doc")), "key")


def without_spans(text: str, found: list[dict]) -> tuple[int, str]:
    """How many words go, and the others joined by one space."""
    words, at, kept = text.encode("utf-8", "surrogatepass").split(), 0, []
    for first, end in merged(found):
        kept += words[at:first]
        at = end
    kept += words[at:]
    return len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")


def passage_digests(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and the hash of the words that stay."""

    def prepare():
        def digest(texts: list[str], found: list[list[dict]]) -> list[tuple]:
            kept = (without_spans(t, s) for t, s in zip(texts, found, strict=True))
            return [(n, sha256(t.encode("utf-8", "surrogatepass")).hexdigest()) for n, t in kept]

        return digest

    changed = with_computed(
        find_earlier_passages(docs, window), ["text", "spans"], "removed bigint, rest string", prepare, drop=("text", "spans", "doc_id")
    ).dropDuplicates(["key"])
    whole = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), words_of(F.col("text")).alias("words")
    ).select("doc_id", "key", F.size("words").cast("long").alias("n_words"), F.sha2(F.array_join("words", " "), 256).alias("all"))
    return whole.join(changed, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("rest", "all").alias("kept_sha256"),
    )
