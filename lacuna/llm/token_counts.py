"""Exact token counts of every prefix of a text, by dynamic programming.

For a vocabulary whose encoder merges neighbouring pieces by rank, a row of
tokens is an encoding exactly when each neighbouring pair of it is one. So
the last token of a prefix is the one candidate that ends there and goes
together with the last token of the prefix before it, and

    count(prefix) = count(prefix without its last token) + 1.

No piece of these vocabularies has white space behind another character, so
a text falls into units (spaces, then other characters) that are encoded
each for itself. A unit's prefixes are computed once per task and then
looked up; a document stores the count at each end of a unit, and with the
unit's own table that is the count at every prefix. How many tokens a text
has, or how much of it fits into a budget, is then answered by addition and
without encoding anything again.

Defined cases: null or empty text has no tokens; control strings inside a
text are ordinary text; characters outside the vocabulary count as their
UTF-8 bytes; repeated rows get a row each; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import with_computed

SPACE = "▁"
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PrefixCounts(dict):
    """Prefix of a unit -> (token count, last token).

    Units that begin alike share their prefixes. A prefix is computed when a
    longer one asks for it, so those at which no token can end cost nothing."""

    #: Prefixes that are kept for later documents of the same task.
    KEPT = 1_000_000
    #: Longer units are computed each time: their prefixes would fill the table.
    LONGEST_KEPT = 40

    def __init__(self, pieces: dict[str, float]):
        super().__init__({"": (0, "")})
        self.scores = pieces
        self.longest = max(map(len, pieces), default=1)
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple[int, str], tuple[int, str]] = {}

    def encode(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the first of equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scored = [self.scores.get(a + b, -1e30) for a, b in zip(parts, parts[1:])]
            best = max(scored)
            if best == -1e30:
                break
            at = scored.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def step(self, text: str, end: int, state) -> tuple[int, str]:
        """Count and last token of ``text[:end]``; ``state(start)`` has those of shorter prefixes."""
        scores, neighbours = self.scores, self.neighbours
        for start in range(max(0, end - self.longest), end):
            token = text[start:end]
            if token in scores or end - start == 1:
                count, last = state(start)
                if last:
                    known = neighbours.get((last, token))
                    if known is None:
                        known = neighbours[last, token] = self.encode(last + token) == [last, token]
                    if not known:
                        continue
                return count + (1 if token in scores else len(token.encode())), token
        raise AssertionError("a single character always ends an encoding")

    def __missing__(self, unit: str) -> tuple[int, str]:
        if len(unit) > self.LONGEST_KEPT:
            return self.prefixes(unit)[-1]
        if len(self) > self.KEPT:
            self.clear()
            self[""] = (0, "")
        # Only prefixes at which a candidate begins are asked for, and kept too.
        out = self.step(unit, len(unit), lambda start: self[unit[:start]])
        self[unit] = out = self.states.setdefault(out, out)  # few differ, so they are shared
        return out

    def prefixes(self, unit: str) -> list[tuple[int, str]]:
        """The states of all prefixes of a unit, from one character on."""
        states = [(0, "")]
        for end in range(1, len(unit) + 1):
            states.append(self.step(unit, end, states.__getitem__))
        return states[1:]


def load_pieces(model: bytes) -> dict[str, float]:
    """Pieces and scores that text can become, from a sentencepiece model's bytes."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto()
    spec.ParseFromString(model)
    norm = spec.normalizer_spec
    if spec.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
        raise ValueError("prefix counts need a BPE model that leaves texts as they are and puts a space in front")
    pieces = {p.piece: p.score for p in spec.pieces if p.type in (_NORMAL, _USER_DEFINED, _UNUSED)}
    if any(SPACE in p.lstrip(SPACE) for p in pieces) or not spec.trainer_spec.byte_fallback:
        raise ValueError("the vocabulary has pieces across white space, or no bytes for unknown characters")
    return pieces


def unit_ends(text: str, table: PrefixCounts) -> tuple[list[str], list[int]]:
    """The units of a text, and the token count at the end of each."""
    units = _UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else []
    total, ends = 0, []
    for u in units:
        total += table[u][0]
        ends.append(total)
    return units, ends


def count_at(units: list[str], ends: list[int], table: PrefixCounts, prefix: int) -> int:
    """Tokens of the first ``prefix`` characters of the text."""
    if prefix <= 0:
        return 0
    left = prefix + 1  # the space in front
    for k, u in enumerate(units):
        if left <= len(u):
            return (ends[k - 1] if k else 0) + table.prefixes(u)[left - 1][0]
        left -= len(u)
    return ends[-1] if ends else 0


def fitting_prefix(units: list[str], ends: list[int], table: PrefixCounts, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    if not ends:
        return 0
    if ends[-1] <= budget:
        return sum(map(len, units)) - 1
    # Every unit has a token at least, so counts at unit ends only grow.
    k = bisect_right(ends, budget)
    whole, before = sum(map(len, units[:k])), ends[k - 1] if k else 0
    return max(whole + max((i for i, (c, _) in enumerate(table.prefixes(units[k]), 1) if before + c <= budget), default=0) - 1, 0)


def token_counts(docs: DataFrame, model_file: str, budget: int, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per document: the ``keep`` columns, ``n_bytes``, ``n_tokens``, ``over_limit`` and
    ``fitting_chars``, the length of the longest prefix within ``budget`` tokens.

    ``model_file`` is read here and travels to the tasks with the function."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        table = PrefixCounts(load_pieces(model.value))

        def count(texts: list[str]) -> list[tuple]:
            counted = (unit_ends(t, table) for t in texts)
            return [(ends[-1] if ends else 0, fitting_prefix(units, ends, table, budget)) for units, ends in counted]

        return count

    ready = docs.select(
        *keep,
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(text, F.lit("")).alias("__text"),
    )
    counted = with_computed(ready, ["__text"], "n_tokens bigint, fitting_chars bigint", prepare, drop=("__text",))
    return counted.withColumn("over_limit", F.col("n_tokens") > budget)
