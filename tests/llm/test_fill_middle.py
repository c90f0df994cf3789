"""Rearranged texts against whole strings. All texts are made up for these tests."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from lacuna.llm.fill_middle import MiddleRules, output_pieces, output_texts, round_trips


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [None, "", "a", "a <P> in it", "<M>", "<", "é😀" * 700, "x" * 30_000]
    texts += ["".join(rng.choices("ab <>PSMé\n", k=rng.randint(1, 90))) for _ in range(200)]
    made = [(i, t, "other", 1) for i, t in enumerate(texts)]
    # Rows repeated side by side and far apart, one doc_id with two texts, and rows without a doc_id.
    return [*made, made[7], made[7], (6, "another text", "other", 2), (None, "no number", None, 3), (None, None, None, 3), *made[:9]]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expected(doc_id, text) -> tuple[str, str, str, str]:
    """Form, output, prefix and middle."""
    text, digits = text or "", sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[8 * k : 8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or h3 % 100 >= 90 or "<P>" in text or "<S>" in text or "<M>" in text:
        return "plain", text, None, None
    if h4 % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", prefix, middle
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", prefix, middle


@pytest.mark.parametrize("piece_chars", [3, 1 << 13])
def test_outputs_and_restored_texts(spark, rows, piece_chars):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string, at int").repartition(5)
    rules = MiddleRules(piece_chars=piece_chars)
    want, outputs = Counter(), Counter()
    for doc_id, text, *_ in rows:
        form, output, prefix, middle = expected(doc_id, text)
        cuts = (None, None) if prefix is None else (len(prefix), len(middle))
        want[(doc_id, len(text or ""), form, *cuts, digest(output), digest(text or ""))] += 1
        outputs[(doc_id, form, output)] += 1
    assert {form for _, form, _ in outputs} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, round_trips(output_pieces(docs, rules), rules).collect())) == want
    assert Counter(map(tuple, output_texts(output_pieces(docs, rules)).collect())) == outputs


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert round_trips(output_pieces(docs)).count() == 0
