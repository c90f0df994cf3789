"""Aligned tokens against loops over the tokenizers' own output. All texts are made up for these tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lacuna.llm import token_alignment
from lacuna.llm.token_alignment import aligned, byte_level_encoder, piece_encoder, with_pair_counts

TEXTS = [None, "", " ", "a", "naïve  café\n\n", "<|endoftext|></s><s>", "▁under▁line", "x" * 5000, "日本語😀 text", "\x00\x01 tab\t", "<0x41> <unk>", "a\n b", "a \n  b ", "é\xa0 x", "!\x1c ?\x1c!", " a ", "a  "]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["tokenizer", "align", "Überraschung", "12345", "don't", "été,", "\n", " ", "the", "interval(s)"]
    texts = [*TEXTS, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40))]
    made = [(i, t, "other") for i, t in enumerate(texts)]
    return [*made, made[20], made[20], (None, "no number", None)]


def expected(rows, files) -> Counter:
    library_a, library_b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library_a.encode_special_tokens = True
    a, b = (read(open(f, "rb").read()) for read, f in zip((byte_level_encoder, piece_encoder), files))
    found = []
    for doc_id, text, _ in rows:
        sides = [library_a.encode(f" {text}", add_special_tokens=False).ids, library_b.encode(text)] if text else [[], []]
        raw = f" {text}".encode()
        if any(b"".join(x.tokens[i] for i in ids) != raw for x, ids in zip((a, b), sides)):
            sides = [[], []]
        spans = []
        for x, ids in zip((a, b), sides):
            at, own = 0, []
            for i in ids:
                own.append((at, at := at + len(x.tokens[i]), i))
            spans.append(own)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in own if low < e <= high) for own in spans) for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        found.append((doc_id, *map(len, sides), ";".join(groups), len(cuts), links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return Counter(
        (d, n_a, n_b, n_groups, len(links), groups, sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))
        for d, n_a, n_b, groups, n_groups, links in found
    )


@pytest.mark.parametrize("sent", [10**6, 0])
def test_groups_and_links(spark, rows, files, monkeypatch, sent):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", sent)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, groups string").repartition(3)
    found = with_pair_counts(aligned(docs, *files)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    want = expected(rows, files)
    assert sum(n for row, n in want.items() if row[1]) > 45
    assert Counter(map(tuple, found.collect())) == want


def test_digests_name_the_groups(spark, files):
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id bigint, text string")
    groups = {r["doc_id"]: r["groups"] for r in aligned(docs, *files).collect()}
    assert groups[2] == "" and len(sha256(groups[1].encode()).hexdigest()) == 64 and groups[1].count("|") == groups[1].count(";") + 1
    assert with_pair_counts(aligned(docs.limit(0), *files)).count() == 0
