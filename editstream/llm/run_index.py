"""A run-length index of short strings that finds longest matches in streamed ones.

The Burrows-Wheeler transform of the joined strings is kept as runs of equal bytes,
with text positions sampled at both ends of each run. A streamed string is read
backwards: as long as the current row continues with the next byte, the match grows;
otherwise the search jumps to the nearer end of a run of that byte, the one that
keeps more of the match, whose sample says where the match now lies.
"""

from __future__ import annotations

import numpy as np

#: UTF-8 never uses the byte 255, so bytes can move up by one to free zero as a separator.
_UP = bytes((b + 1) % 256 for b in range(256))


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
    return order, rank


def sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and what each has in common with the one before (up to 255)."""
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8))
    order, rank = _ranks(np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (n,), (1,)).astype(np.uint64))
    levels, step = [rank], 8
    while rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        order, rank = _ranks(rank * (n + 1) + after)
        levels.append(rank)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        a += same * (8 << level)
        b += same * (8 << level)
    going = np.ones(n - 1, bool)
    for _ in range(7):
        going &= (np.maximum(a, b) < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
        a += going
        b += going
    return order, np.concatenate(([0], np.minimum(a - order[:-1], 255))).astype(np.uint8)


class RunIndex:
    """Index of ``strings``, each with an ``owner``; matches are at least ``length`` bytes."""

    def __init__(self, strings: list[bytes], owners: np.ndarray, length: int):
        text = np.frombuffer(b"\0".join(s.translate(_UP) for s in strings) + b"\0", np.uint8)
        order, common = sorted_suffixes(text)
        self.length = length
        before = text[order - 1]
        self.start = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        self.end = np.append(self.start[1:], len(text)) - 1
        self.byte = before[self.start].astype(np.int64)
        self.at_start, self.at_end = order[self.start], order[self.end]
        by_byte = np.lexsort((self.start, self.byte))
        sizes = (self.end - self.start + 1)[by_byte]
        self.target = np.empty(len(sizes), np.int64)
        self.target[by_byte] = np.cumsum(sizes) - sizes
        self.by_byte, self.keys = by_byte, self.byte[by_byte] * len(sizes) + by_byte
        self.least = [common]  # least common length over spans of 1, 2, 4, ... rows
        while 2 << (len(self.least) - 1) <= len(common):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))
        # The least owner of each string of the wanted length, by its place in the text.
        string = np.cumsum(np.concatenate(([0], text[:-1] == 0)))
        groups = np.flatnonzero(common < length)
        least = np.minimum.reduceat(owners[string[order]], groups)
        self.owner = np.empty(len(text), owners.dtype)
        self.owner[order] = np.repeat(least, np.diff(np.append(groups, len(text))))

    def _common(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Common length of the suffixes in rows ``low`` < ``high``."""
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            pick = level == k
            table = self.least[k]
            out[pick] = np.minimum(table[low[pick] + 1], table[high[pick] - (1 << k) + 1])
        return out

    def first_owners(self, strings: list[bytes], missing: int) -> np.ndarray:
        """By string and position: the least owner of the ``length`` bytes from there on, or ``missing``."""
        sizes = np.array([len(s) for s in strings])
        width, runs = int(sizes.max()), len(self.start)
        codes = np.zeros((len(strings), width), np.int64)  # aligned to the right
        codes[np.arange(width) >= (width - sizes)[:, None]] = np.frombuffer(b"".join(strings).translate(_UP), np.uint8)
        out = np.full((len(strings), width), missing, self.owner.dtype)
        row, place, matched = np.zeros(len(strings), np.int64), np.full(len(strings), self.at_start[0]), np.zeros(len(strings), np.int64)
        for column in range(width - 1, -1, -1):
            live = np.flatnonzero(codes[:, column])
            byte, at = codes[live, column], row[live]
            run = np.searchsorted(self.start, at, "right") - 1
            off = np.flatnonzero(self.byte[run] != byte)
            if len(off):
                nearest = np.searchsorted(self.keys, byte[off] * runs + run[off])
                down, up = self.by_byte[np.minimum(nearest, runs - 1)], self.by_byte[np.maximum(nearest - 1, 0)]
                is_down, is_up = (nearest < runs) & (self.byte[down] == byte[off]), (nearest > 0) & (self.byte[up] == byte[off])
                common_down, common_up, here = np.full(len(off), -1), np.full(len(off), -1), at[off]
                common_down[is_down] = self._common(here[is_down], self.start[down[is_down]])
                common_up[is_up] = self._common(self.end[up[is_up]], here[is_up])
                lower = common_down >= common_up
                run[off] = np.where(lower, down, up)
                at[off] = np.where(lower, self.start[down], self.end[up])
                place[live[off]] = np.where(lower, self.at_start[down], self.at_end[up])
                matched[live[off]] = np.minimum(matched[live[off]], np.maximum(np.maximum(common_down, common_up), 0))
                assert (is_down | is_up).all(), "only strings of indexed bytes can be streamed"
            row[live] = self.target[run] + at - self.start[run]
            place[live] = (place[live] - 1) % len(self.owner)
            matched[live] += 1
            long = live[matched[live] >= self.length]
            out[long, column + sizes[long] - width] = self.owner[place[long]]
        return out
