"""How the tokens of two tokenizers cover each other, text by text.

Both tokenizers encode the same bytes, so every token is an interval. Tokens
of both, sorted by start, fall into groups by coalescing: a group ends where
the next start reaches the furthest end so far, which is where tokens of both
sides end together. Inside a group, every pair of overlapping tokens is a
link. Corpus-wide counts of linked ids (in how many texts a pair is linked)
tell which token of the one vocabulary stands for which of the other.

Texts are handled in batches: one sort and one running maximum serve all texts
of a batch. A text's distinct pairs are written once, as two arrays, and
counted and looked up from there.

Defined cases: null and empty texts, and texts whose tokens of either side
don't give back their bytes, have no tokens; special strings inside texts are
ordinary text; repeated rows count as texts of their own; an empty table
gives an empty result; names of other columns don't matter.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lacuna.llm.batches import of_size
from lacuna.llm.tables import written
from lacuna.llm.token_counts import load_pieces

#: An id pair is one number: the first id times this, plus the second.
SECOND_IDS = 1 << 24
#: Pairs whose counts are sent to all tasks at once, some 100 MB; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


#: How byte-level BPEs cut texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Between two words with one space. Neither kind of tokenizer joins text across
#: such a place, so the stretches between them are encoded each for itself.
_CUT = re.compile(r"(?<=\S)(?= \S)")


class Encoder:
    """``encode`` gives the ids of stretches, which all start with a space; ``tokens`` has the bytes of each id.

    Keeps what it encoded: the ``ids`` of all stretches in a row, their ``sizes``,
    and whether the ids give back the ``same`` bytes, which an ``exact`` vocabulary always does."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes], exact: bool = False):
        self.encode, self.tokens, self.exact = encode, tokens, exact
        self.forget()

    def forget(self) -> None:
        self.ids, self.sizes, self.same = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, bool)

    def add(self, stretches: list[str]) -> None:
        ids, sizes, same = [self.ids], [self.sizes], [self.same]
        for k in range(0, len(stretches), 10_000):
            some = stretches[k : k + 10_000]
            found = self.encode(some)
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
            sizes.append(np.fromiter(map(len, found), np.int32, len(some)))
            same.append(np.ones(len(some), bool) if self.exact else self.gives_back(found, some))
        self.ids, self.sizes, self.same = map(np.concatenate, (ids, sizes, same))

    def gives_back(self, found: list[list[int]], stretches: list[str]) -> np.ndarray:
        texts = (b"".join(map(self.tokens.__getitem__, x)) for x in found)
        return np.fromiter((t == s.encode("utf-8", "surrogatepass") for t, s in zip(texts, stretches, strict=True)), bool, len(found))


class Numbers(dict):
    """Numbers new keys in the order in which they are asked for."""

    def __missing__(self, key: str) -> int:
        n = self[key] = len(self)
        return n


def byte_level_encoder(file: bytes) -> Encoder:
    """A byte-level BPE from the content of its JSON file.

    Its ids number the tokens in the order of their merges, so they are the
    ranks by which a plain BPE merges, several times as fast."""
    import tiktoken

    spec = json.loads(file)
    vocabulary, merges, cut = spec["model"]["vocab"], spec["model"]["merges"], spec["pre_tokenizer"]
    joined = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if spec["normalizer"] or cut["type"] != "ByteLevel" or not cut.get("use_regex", True) or joined != sorted(joined):
        raise ValueError("alignment needs a byte-level BPE that leaves texts as they are, cuts them into words and numbers tokens by merge")
    # Printable bytes stand for themselves, all others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encode = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return Encoder(lambda stretches: list(map(encode, stretches)), tokens, exact=True)


def piece_encoder(file: bytes) -> Encoder:
    """A sentencepiece model, which puts the space in front itself, from the content of its file."""
    import sentencepiece

    load_pieces(file)  # refuses models that join text across words
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte = re.compile(r"<0x([0-9A-F]{2})>")
    tokens = [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
    return Encoder(lambda stretches: model.encode([s[1:] for s in stretches], num_threads=1), tokens)


def encoder(name: str, file: bytes) -> Encoder:
    return byte_level_encoder(file) if name.endswith(".json") else piece_encoder(file)


def group_numbers(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval; intervals come sorted by start."""
    furthest = np.maximum.accumulate(ends)
    return np.cumsum(np.concatenate([np.zeros(min(1, len(starts)), bool), starts[1:] >= furthest[:-1]]))


def overlaps(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (places in both lists) of intervals that overlap; each list is sorted and has no gaps."""
    low = np.searchsorted(second[1], first[0], side="right")
    n = np.searchsorted(second[0], first[1], side="left") - low
    one = np.repeat(np.arange(len(n)), n)
    return one, np.arange(len(one)) + np.repeat(low - np.cumsum(n) + n, n)


class Aligner:
    """Aligns texts batch by batch; ``columns`` are what it gives for each."""

    #: Stretches that are kept for later texts of the same task.
    KEPT = 400_000

    columns = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, links array<int>"

    def __init__(self, a: Encoder, b: Encoder):
        self.sides, self.known = (a, b), Numbers()
        self.sizes = [np.fromiter(map(len, s.tokens), np.int64, len(s.tokens)) for s in self.sides]
        self.ids = max(len(a.tokens), len(b.tokens))
        #: Each id's digits with what follows it: a token of its side, the other side, a group, nothing.
        self.digits = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.ids)], pa.large_string())

    def encoded(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides for all texts in a row, and how many each text has; none where either side's bytes aren't the text's."""
        cut = [_CUT.split(" " + t) if t else [] for t in texts]
        owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, cut), np.int64, len(texts)))
        if len(self.known) > self.KEPT:
            self.known.clear()
            for side in self.sides:
                side.forget()
        before = len(self.known)
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, len(owner))
        new = list(islice(self.known, before, None))
        for side in self.sides:
            side.add(new)
        other = ~(self.sides[0].same & self.sides[1].same)[which]
        if other.any():
            kept = np.bincount(owner[other], minlength=len(texts))[owner] == 0
            which, owner = which[kept], owner[kept]
        ids, counts = [], []
        for side in self.sides:
            n = side.sizes[which].astype(np.int64)
            first = (np.cumsum(side.sizes, dtype=np.int64) - side.sizes)[which] - (np.cumsum(n) - n)
            ids.append(side.ids[np.repeat(first, n) + np.arange(n.sum())].astype(np.int64))
            counts.append(np.bincount(np.repeat(owner, n), minlength=len(texts)))
        return ids, counts

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        (ids, counts), edges = self.encoded(texts), np.arange(len(texts) + 1)
        # Both sides have the same bytes in each text, so places in the whole batch agree.
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids, strict=True)]
        starts = [e - size[i] for e, size, i in zip(ends, self.sizes, ids, strict=True)]
        owners = [np.repeat(edges[:-1], n) for n in counts]

        side = np.repeat([0, 1], [len(i) for i in ids])
        by_start = np.lexsort((side, np.concatenate(starts)))
        group = np.empty(len(side), np.int64)
        group[by_start] = group_numbers(np.concatenate(starts)[by_start], np.concatenate(ends)[by_start])
        order = np.lexsort((side, group))
        group, side, owner = group[order], side[order], np.concatenate(owners)[order]
        new_group = np.append(group[1:] != group[:-1], True)[: len(group)]
        new_text = np.append(owner[1:] != owner[:-1], True)[: len(group)]
        new_side = np.append(side[1:] != side[:-1], True)[: len(group)]
        follows = np.where(new_text, 3, np.where(new_group, 2, np.where(new_side, 1, 0)))
        shown = self.digits.take(pa.array(follows * self.ids + np.concatenate(ids)[order]))
        # The digits of all tokens lie in a row; a text's groups are a stretch of it.
        letters = np.frombuffer(shown.buffers()[1], np.int64)[: len(shown) + 1] if len(shown) else np.zeros(1, np.int64)
        texts_at = letters[np.searchsorted(owner, edges)]
        groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts_at.tobytes()), shown.buffers()[2] or pa.py_buffer(b""))

        one, other = overlaps((starts[0], ends[0]), (starts[1], ends[1]))
        linked = owners[0][one] * (SECOND_IDS * self.ids) + ids[0][one] * SECOND_IDS + ids[1][other]
        distinct, times = np.unique(linked, return_counts=True)
        offsets = pa.array(np.searchsorted(distinct, edges * (SECOND_IDS * self.ids)), pa.int32())
        per_text = [*counts, np.bincount(owner[new_group], minlength=len(texts)), np.bincount(owners[0][one], minlength=len(texts))]
        return [
            *(pa.array(x, pa.int64()) for x in per_text),
            groups.cast(pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(distinct % (SECOND_IDS * self.ids))),
            pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
        ]


def aligned(docs: DataFrame, file_a: str, file_b: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per text: the ``keep`` columns, token counts ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, the ``groups`` as a string (``a1,a2|b1;a3|b2,b3``: ids in
    order), its distinct linked ``pairs`` of ids, and how many ``links`` each has.

    The files are read here and travel to the tasks with the function: a
    byte-level BPE (``.json``) or a sentencepiece model (``.model``) each."""
    files = []
    for name in (file_a, file_b):
        with open(name, "rb") as f:
            files.append((name, docs.sparkSession.sparkContext.broadcast(f.read())))
    ready = docs.select(*keep, F.col(text).alias("__text"))
    out = StructType([*ready.drop("__text").schema, *StructType.fromDDL(Aligner.columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*(encoder(name, held.value) for name, held in files))
        for batch in of_size(batches, "__text", 1 << 21):
            columns = aligner.align(batch.column("__text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns], out.names)

    return ready.mapInArrow(run, out)


def pair_counts(texts: DataFrame) -> DataFrame:
    """Per linked ``pair`` of ids: ``n``, the number of texts that link it, and
    whether it is ``best``: no other pair of the same first id has more."""
    counts = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    # A window holds the pairs of one id: at most one for each id of the other side.
    same_id = Window.partitionBy(F.shiftright("pair", SECOND_IDS.bit_length() - 1))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_id))


def with_pair_counts(texts: DataFrame) -> DataFrame:
    """``aligned`` texts with ``n_best``, their links whose pair is the best of its first
    id, and ``count_sum``, the sum of the pairs' counts over all links."""
    texts = written(texts.withColumn("__row", F.monotonically_increasing_id()))
    counts = written(pair_counts(texts))
    links = texts.select("__row", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select("__row", "link.*")
    known = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    sums = (
        links.join(known, links["pairs"] == known["pair"])
        .groupBy("__row")
        .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    )
    return texts.drop("pairs", "links").join(sums, "__row", "left").drop("__row").fillna(0, ["n_best", "count_sum"])
