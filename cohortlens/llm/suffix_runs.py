"""Sorted runs of strings: front coding and merging without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the longest common prefix of two strings that agree in their first ``known`` bytes."""
    size = min(len(a), len(b))
    if a[known:size] == b[known:size]:
        return size
    step = 16
    while a[known : known + step] == b[known : known + step]:
        known += step
        step *= 2
    left, right = a[known : min(known + step, size)], b[known : min(known + step, size)]
    different = int.from_bytes(left, "big") ^ int.from_bytes(right, "big")
    return known + len(left) - (different.bit_length() + 7) // 8


def front_coded(run: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """A sorted run as the lengths shared with the string before, the lengths of the rest, and the rests."""
    shared = [common_prefix(a, b) for a, b in zip([b"", *run], run, strict=False)]
    rests = [x[n:] for x, n in zip(run, shared, strict=True)]
    return np.array(shared, np.uint32).tobytes(), np.array([*map(len, rests)], np.uint32).tobytes(), b"".join(rests)


def decoded(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each with the length of the prefix shared with the one before."""
    before, at = b"", 0
    for same, size in zip(np.frombuffer(shared, np.uint32).tolist(), np.frombuffer(sizes, np.uint32).tolist(), strict=True):
        before = before[:same] + rests[at : at + size]
        at += size
        yield same, before


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs; yields the prefix shared with the string before, the string, and its run.

    A loser tree holds at each inner node the string that lost there, with the length of the prefix it shares
    with the winner.  Of two strings the one that shares more with the last output is the smaller; only if
    both share as much are they compared, and only from there on.
    """
    count = len(runs)
    heads: list[tuple[int, bytes] | None] = [next(run, None) for run in runs]

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if x[0] != y[0]:
            return (a, b) if x[0] > y[0] else (b, a)
        same = common_prefix(x[1], y[1], x[0])
        if x[1][same:] <= y[1][same:]:
            heads[b] = same, y[1]
            return a, b
        heads[a] = same, x[1]
        return b, a

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if count > 1 else 0
    while count and heads[winner] is not None:
        yield *heads[winner], winner
        heads[winner] = next(runs[winner], None)
        node = (winner + count) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2
