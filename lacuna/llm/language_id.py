"""Language of documents by a linear-chain conditional random field over words.

Every word gets a score per language from its features: the word itself
(the lexicon), its first and last one to three characters, and all of its
character trigrams. Learned transitions say how likely a word's language follows that
of the word before. Forward-backward sums over all labellings and gives the
probability of each language at each word, so a text may switch languages
on the way. A document's language is the one with the largest share.

The field is fitted on a sample of labelled documents, whose size is a
parameter. Training sequences splice stretches of documents in different
languages, so that there are switches to learn from. Prediction reads whole
texts.

Defined cases: null text, and text without a letter, is ``und`` with score 0;
rows without a label are not learned from; without any labelled row every
text is ``und``; with one language, every text with a letter is that;
repeated rows are predicted alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import send, with_computed

BUCKETS = 1 << 16
#: Features of a word besides its trigrams: itself and six affixes.
SLOTS = 7
UNKNOWN = "und"
#: Odd multipliers of the feature hash.
_BASE, _SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Letters, and some other numbers such as superscripts.
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageField:
    languages: list[str]
    #: Hashed feature -> score per language.
    weights: np.ndarray
    #: Language before, language after -> score.
    transitions: np.ndarray


@dataclass
class Features:
    """Hashed features of some words: ``whole`` has a row of ``SLOTS`` for each;
    ``trigrams`` has those of all words in a row, ``n`` of them for each."""

    whole: np.ndarray
    trigrams: np.ndarray
    n: np.ndarray

    def of(self, words: np.ndarray) -> Features:
        """The features of the words with these numbers."""
        n = self.n[words]
        first = (np.cumsum(self.n) - self.n)[words] - (np.cumsum(n) - n)
        return Features(self.whole[words], self.trigrams[np.repeat(first, n) + np.arange(n.sum())], n)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each word's features, per language."""
        if not len(self.n):
            return np.zeros((0, weights.shape[1]))
        out = np.add.reduceat(weights[self.trigrams], np.cumsum(self.n) - self.n, axis=0)
        for kind in self.whole.T:
            out += weights[kind]
        return out


def features(words: list[str]) -> Features:
    """A feature is a stretch of the word between its marks. Running sums over
    all letters give the hash of any stretch."""
    marked = [f"<{w.lower()}>" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    powers = np.cumprod(np.full(len(letters) + 1, _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(letters) + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * powers[:-1])])
    stop = np.cumsum(np.fromiter(map(len, marked), np.int64, len(marked)))
    start = np.concatenate([np.zeros(1, np.int64), stop])[:-1]

    def hashed(kind: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (sums[end] - sums[first]) * inverse[first] + np.uint64(kind)
        return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(_SPREAD) >> np.uint64(48)).astype(np.int64) % BUCKETS

    whole = [hashed(0, start, stop)]
    whole += [hashed(k, start + 1, np.minimum(start + 1 + k, stop)) for k in (1, 2, 3)]
    whole += [hashed(3 + k, np.maximum(stop - 1 - k, start), stop - 1) for k in (1, 2, 3)]
    # Every letter has a trigram around it.
    n = stop - start - 2
    first = np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return Features(np.stack(whole, axis=1), hashed(SLOTS, first, first + 3), n)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def emissions(scores: np.ndarray) -> np.ndarray:
    """Each word's scores as factors, the best language's being 1."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -200.0))


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word and language, the weight of all labellings up to it, and of all from it on.

    ``scores`` holds the sequences one after another, ``lengths`` (falling,
    none 0) their sizes. All sequences step forward together. Each word's
    weights are scaled on their own."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    emit = emissions(scores)
    move = np.exp(transitions - transitions.max())
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    active = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), side="left")
    for t, k in enumerate(active):
        at = starts[:k] + t
        a = emit[at] if t == 0 else (ahead[at - 1] @ move) * emit[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        b = (back[at + 1] * emit[at + 1]) @ move.T
        back[at] = b / b.sum(axis=1, keepdims=True)
    return ahead, back * emit


def marginals(ahead: np.ndarray, behind: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Probability of each language at each word."""
    # Both sides hold the word's own score; take it out of one.
    out = ahead * behind / emissions(scores)
    return out / out.sum(axis=1, keepdims=True)


def fit_field(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.3, seed: int = 5) -> LanguageField:
    """Fit weights and transitions by gradient steps on spliced sequences."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageField([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    pieces = []
    for text, label in zip(texts, labels, strict=True):
        words = [vocabulary.setdefault(w, len(vocabulary)) for w in text.split()]
        pieces += [(words[i : i + 20], languages.index(label)) for i in range(0, len(words), 20)]
    table = features(list(vocabulary))
    field = LanguageField(languages, np.zeros((BUCKETS, len(languages))), np.zeros((len(languages),) * 2))
    squares = np.zeros((BUCKETS, len(languages)))
    for _ in range(epochs):
        order = rng.permutation(len(pieces))
        for first in range(0, len(order), 400):
            chosen = [pieces[i] for i in order[first : first + 400]]
            # Sequences of five stretches each.
            groups = sorted((chosen[i : i + 5] for i in range(0, len(chosen), 5)), key=lambda g: -sum(len(w) for w, _ in g))
            words = np.array([w for g in groups for ws, _ in g for w in ws], dtype=np.int64)
            truth = np.array([y for g in groups for ws, y in g for _ in ws], dtype=np.int64)
            lengths = np.array([sum(len(w) for w, _ in g) for g in groups])
            seen = table.of(words)
            scores = seen.scores(field.weights)
            ahead, behind = forward_backward(scores, lengths, field.transitions)
            error = -marginals(ahead, behind, scores)
            error[np.arange(len(truth)), truth] += 1
            slots = np.concatenate([seen.whole.ravel(), seen.trigrams])
            steps = np.stack([np.bincount(slots, np.concatenate([np.repeat(e, SLOTS), np.repeat(e, seen.n)]), BUCKETS) for e in error.T], axis=1)
            squares += steps**2
            field.weights += rate * steps / np.sqrt(squares + 1e-6)
            # Neighbours inside a sequence: those seen, less those that the field expects.
            inner = np.setdiff1d(np.arange(len(truth)), np.cumsum(lengths) - 1)
            pairs = ahead[inner, :, None] * np.exp(field.transitions) * behind[inner + 1, None, :]
            moves = -(pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.add.at(moves, (truth[inner], truth[inner + 1]), 1)
            field.transitions += rate * moves / len(truth)
    return field


def fit(labelled: DataFrame, per_language: int = 150) -> LanguageField:
    """Fit on about ``per_language`` documents of each language, chosen by a hash of doc_id."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    draw = (F.xxhash64("doc_id", F.lit("language sample")).bitwiseAND((1 << 52) - 1)) / float(1 << 52)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    sample = known.where(draw < share[F.col("lang")]).select("doc_id", "text", "lang").collect() if counts else []
    sample.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    return fit_field([r["text"] for r in sample], [r["lang"] for r in sample])


def predict(docs: DataFrame, field: LanguageField, words_at_once: int = 300_000) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's words in that language."""
    model = send(docs, field)

    def prepare():
        held = model()

        def scores_of(words: list[str]) -> np.ndarray:
            numbered = pa.array(words, pa.large_string()).dictionary_encode()
            distinct = numbered.dictionary.to_pylist()
            parts = [features(distinct[i : i + 20_000]).scores(held.weights) for i in range(0, len(distinct), 20_000)]
            return np.concatenate(parts)[numbered.indices.to_numpy()]

        def label(texts: list[list[str]]) -> list[tuple]:
            lengths = np.array([len(t) for t in texts])
            scores = scores_of([w for t in texts for w in t])
            found = marginals(*forward_backward(scores, lengths, held.transitions), scores)
            shares = np.add.reduceat(found, np.concatenate([[0], np.cumsum(lengths)[:-1]]), axis=0) / lengths[:, None]
            best = shares.argmax(axis=1)
            return [(held.languages[b], float(min(1.0, s[b]))) for b, s in zip(best, shares, strict=True)]

        def all_texts(texts: list[str | None]) -> list[tuple]:
            out: list[tuple] = [(UNKNOWN, 0.0)] * len(texts)
            split = [(i, t.split()) for i, t in enumerate(texts) if t and held.languages and has_letter(t)]
            split.sort(key=lambda x: -len(x[1]))
            while split:
                n, words = 0, 0
                while n < len(split) and (not n or words + len(split[n][1]) <= words_at_once):
                    words += len(split[n][1])
                    n += 1
                for (i, _), found in zip(split[:n], label([w for _, w in split[:n]]), strict=True):
                    out[i] = found
                split = split[n:]
            return out

        return all_texts

    return with_computed(docs, ["text"], "lang_pred string, score double", prepare, at_once=4000)
