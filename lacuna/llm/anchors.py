"""Windows of texts, dealt by content so that equal windows meet.

A text is a row of units (bytes or words), a window is ``window`` of them in
a row. Of all stretches of ``gram`` units in a window, the one with the
smallest hash is the window's anchor. Equal windows have equal anchors at
equal places, so only windows of the same anchor need to be compared.
Neighbouring windows mostly share their anchor: such a run of windows, with
all text it covers, is a slice, and one row stands for all of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at once; positions must fit into _PLACE.
CHUNK = 1 << 19
_PLACE = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Windows:
    """What a window is: its units (``byte`` or ``word``), their number, and the anchor's."""

    unit: str
    window: int
    gram: int

    def units(self, text: str) -> bytes:
        """The text as bytes; between words stands one space."""
        raw = text.encode("utf-8", "surrogatepass")
        return raw if self.unit == "byte" else b" ".join(raw.split())

    def cut(self, raw: bytes, words: list[bytes] | None, start: int, n_windows: int) -> bytes:
        """The slice of ``n_windows`` windows from unit ``start`` on; ``words`` if units are words."""
        end = start + n_windows + self.window - 1
        return raw[start:end] if words is None else b" ".join(words[start:end])


class Hasher:
    """Hashes all stretches of byte buffers, each in constant time; the same in every task."""

    def __init__(self, size: int = 1 << 20):
        #: Random odd value of each byte; powers of the base and of its inverse, modulo 2**64.
        self.values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.grow(size)

    def grow(self, size: int) -> None:
        self.up, self.down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        for powers in (self.up, self.down):
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)

    def read(self, raw: bytes) -> None:
        """Take ``raw`` as the buffer that ``of`` hashes."""
        if len(raw) >= len(self.up):
            self.grow(2 * len(raw))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.values[np.frombuffer(raw, np.uint8)] * self.up[: len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        h ^= h >> np.uint64(32)
        h *= _MIX
        return h ^ (h >> np.uint64(29))


def smallest_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbouring values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (size - reach)], values[size - reach :])


def slices_of(texts: list[bytes], spec: Windows, hashes: Hasher) -> dict[str, np.ndarray]:
    """All slices of some texts: ``text`` (its number), ``start`` (unit), ``n``
    (windows), ``at`` (units before the anchor), ``anchor`` and ``slice`` (hashes)."""
    raw = b"\n".join(texts) if spec.unit == "word" else b"".join(texts)
    gap = int(spec.unit == "word")
    buffer = np.frombuffer(raw, np.uint8)
    if gap:
        stops = np.append(np.flatnonzero((buffer == 32) | (buffer == 10)), len(buffer)).astype(np.int64)
        starts = np.concatenate([[0], stops[:-1] + 1])
        owner_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    else:
        starts = np.arange(len(buffer), dtype=np.int64)
        stops = starts + 1
        owner_ends = np.cumsum([len(t) for t in texts])
    n_windows = len(starts) - spec.window + 1
    if n_windows < 1:
        return {c: np.zeros(0, np.int64) for c in ("text", "start", "n", "at", "anchor", "slice")}
    hashes.read(raw)
    grams = hashes.of(starts[: len(starts) - spec.gram + 1], stops[spec.gram - 1 :])
    # The place in the low bits breaks ties to the left and says where the smallest was.
    placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (smallest_in_windows(placed, spec.window - spec.gram + 1) & _PLACE).astype(np.int64)
    text = np.searchsorted(owner_ends, starts, side="right" if not gap else "left")
    whole = text[:n_windows] == text[spec.window - 1 :]
    new = np.ones(n_windows, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:n_windows] != text[: n_windows - 1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    # A slice ends before the next window that is new or not within one text.
    edges = np.append(np.flatnonzero(new | ~whole), n_windows)
    n = edges[np.searchsorted(edges, first, side="right")] - first
    text_start = np.searchsorted(text, np.arange(len(texts)), side="left")
    return {
        "text": text[first],
        "start": first - text_start[text[first]],
        "n": n,
        "at": anchor[first] - first,
        "anchor": grams[anchor[first]].view(np.int64),
        "slice": hashes.of(starts[first], stops[first + n + spec.window - 2]).view(np.int64),
    }
