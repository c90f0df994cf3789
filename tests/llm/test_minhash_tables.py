"""Near copies against all pairs of sets. All texts are made up for these tests."""

import random
from collections import Counter

import numpy as np
import pytest

from lacuna.llm.jaccard_join import Similar
from lacuna.llm.minhash_tables import Collections, half_keys, near_copies


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    texts = [None, "", " \n", "one", "ONE", "two words", "x" * 3000, "na " * 400]
    for size in (40, 150, 900):
        base, passage = words(size), words(size // 2)
        for _ in range(25):
            # Copies with few or many changed words, on both sides of the limit, and texts that share a half.
            near = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                near[rng.randrange(size)] = rng.choice(vocabulary)
            texts += [" ".join(near), " ".join(passage + words(size // 2))]
    made = [(i, t, "other", "x") for i, t in enumerate(texts)]
    return [*made, made[9], made[0], (None, "one", "other", "x"), (None, "without a number", "other", "x")]


@pytest.mark.parametrize("rules", [Similar(5, 85), Similar(5, 80)])
def test_classes_equal_those_of_all_pairs(spark, rows, rules):
    sets = []
    for _, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and label[a] != label[b] and 100 * len(x & y) >= rules.percent * len(x | y):
                label = [label[b] if c == label[a] else c for c in label]
    names = {}
    for c, (doc_id, *_) in zip(label, rows):
        names[c] = min((i for i in (names.get(c), doc_id) if i is not None), default=None)
    want = Counter((r[0], len(s), names[c], r[0] == names[c]) for r, s, c in zip(rows, sets, label))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string, one string").repartition(4)
    assert len(names) > 80
    assert Counter(map(tuple, near_copies(docs, rules).collect())) == want


def test_half_keys_agree_as_often_as_sets_are_similar():
    rng, spec = np.random.default_rng(2), Collections(halves=200, minhashes=2)
    both, rest = rng.integers(0, 1 << 63, 3000, dtype=np.uint64), rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    one, other = np.concatenate([both, rest[:500]]), np.concatenate([both, rest[500:]])
    same = half_keys(one, spec.functions(), 200) == half_keys(other, spec.functions(), 200)
    assert abs(same.mean() - 0.75**2) < 0.08


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
