"""Finding and removing passages of test items in documents.

All items are normalised to lower-case words and put into one generalised
suffix automaton: each state stands for the word sequences that end at the
same places of the items. Streaming a document's words through it gives, at
every word, the longest sequence ending there that also occurs in an item.
Where it reaches the window length (ten words, or the whole of a shorter
item), the window's words are hit, and the state names the items.

Only runs of words that all occur in some item can hold a match, so the
automaton sees a small part of the corpus. The automaton is sent to all
tasks; its size is checked, and larger item tables are handled in as many
automata as it takes.

Defined cases: null text has no words; items without a word match nothing;
equal items are all named; repeated rows get a row each; with no items
nothing is hit; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import send, with_computed
from lacuna.llm.suffix_automaton import SuffixAutomaton

WINDOW = 10
#: Words of items that one automaton holds: about 200 bytes each in every task.
AUTOMATON_WORDS = 400_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def item_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_NORMAL).split()


class ItemAutomaton(SuffixAutomaton):
    """Automaton over the word numbers of items, with the items' windows marked in it."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        super().__init__()
        self.vocabulary: dict[bytes, int] = {}
        self.items = ["" if i is None else str(i) for i, _ in items]
        #: State -> {window length: items with such a window that ends there}.
        self.windows: dict[int, dict[int, list[int]]] = {}
        self.shortest = window
        numbered = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in item_words(t)] for _, t in items]
        for words in numbered:
            self.add(words)
        for k, words in enumerate(numbered):
            size = min(window, len(words))
            self.shortest = min(self.shortest, size or window)
            state, n = 0, 0
            for w in words:
                state, n = self.step(state, n, w)
                if n >= size:
                    held = self.windows.setdefault(self.state_of(state, size), {}).setdefault(size, [])
                    if k not in held[-1:]:
                        held.append(k)

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Merged spans of hit words as [first, end), and the items that have them."""
        spans: list[list[int]] = []
        items: set[int] = set()
        numbers = list(map(self.vocabulary.get, words))
        at, total = 0, len(numbers)
        numbers.append(None)
        while at < total:
            # The next run of known words that is long enough: look at its last place first.
            end = at + self.shortest
            if end > total:
                break
            back = end - 1
            while back >= at and numbers[back] is not None:
                back -= 1
            if back >= at:
                at = back + 1
                continue
            state, n = 0, 0
            while numbers[at] is not None:
                state, n = self.step(state, n, numbers[at])
                at += 1
                if n >= self.shortest:
                    self._collect(state, n, at, spans, items)
        return spans, items

    def _collect(self, state: int, n: int, end: int, spans: list[list[int]], items: set[int]) -> None:
        longest = 0
        while state > 0 and self.length[state] >= self.shortest:
            for size, held in self.windows.get(state, {}).items():
                if size <= n:
                    items.update(held)
                    longest = max(longest, size)
            state = self.link[state]
        if longest:
            first = end - longest
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append([first, end])


def automata(items: DataFrame, window: int = WINDOW) -> list[ItemAutomaton]:
    """Automata over all items (item_id, text), none above ``AUTOMATON_WORDS`` words."""
    out, held, words = [], [], 0
    for item_id, text in items.select("item_id", "text").where("text IS NOT NULL").orderBy("item_id", "text").toLocalIterator():
        n = len(item_words(text))
        if held and words + n > AUTOMATON_WORDS:
            out.append(ItemAutomaton(held, window))
            held, words = [], 0
        held.append((item_id, text))
        words += n
    return [*out, *([ItemAutomaton(held, window)] if held else [])]


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def without_words(text: str, spans: list[list[int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
    kept, at = [], 0
    for a, b in spans:
        kept.append(raw[at : places[a][0]])
        at = places[b - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document (column ``text``) its ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` and ``hit_spans``, the first and next-after-last word of each hit span."""
    parts = [send(docs, a) for a in automata(items, window)]

    def prepare():
        held = [part() for part in parts]

        def find(texts: list[str | None]) -> list[tuple]:
            rows = []
            for words in (item_words(t) if t is not None else [] for t in texts):
                spans, names = [], set()
                for a in held:
                    s, i = a.hits(words)
                    spans += s
                    names.update(a.items[k] for k in i)
                if len(held) > 1:
                    spans = _merged(spans)
                digest = sha256(",".join(sorted(names)).encode()).hexdigest()
                rows.append((len(words), sum(b - a for a, b in spans), len(names), digest, spans))
            return rows

        return find

    added = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, hit_spans array<array<int>>"
    return with_computed(docs, ["text"], added, prepare)


def without_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without hit spans; documents with more than ``max_coverage`` of their words hit are left out."""

    def prepare():
        return lambda texts, spans: [(without_words(t, s) if s else t,) for t, s in zip(texts, spans, strict=True)]

    found = find_items(docs, items, window).where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return with_computed(found, ["text", "hit_spans"], "text string", prepare).select(*docs.columns)
