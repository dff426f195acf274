"""Removal of passages that occur more than once, by a distributed sort of sparse suffixes.

Sorting the suffixes at all bytes of a corpus would move every byte hundreds of times.  A string of ``length``
bytes is found by fewer: each such window of a text names an *anchor*, the place in it where half as many bytes
have the least hash.  Equal windows have their anchors in the same place, and neighbouring windows share theirs.

1. Anchors whose own bytes occur only once in the corpus are dropped: no window there can repeat.
2. For the others, the suffix from the anchor on and the bytes before it, as far as its windows reach, are sorted
   in each task, front-coded, and exchanged.  Receiving tasks merge the runs with loser trees that know the common
   prefixes, which brings equal suffixes together, and count windows once per different suffix.
3. An anchor within a very common passage has more suffixes than a task should hold.  Its windows are counted by
   their own hashes instead, first within each piece of text, so that no window is sent more than once a piece.
4. Bytes covered by repeated windows are cut out of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.suffix_runs import decoded, front_coded, merged
from cohortlens.llm.text import BYTE_CODES, PIECE_BYTES, mixed, pieces, powers, utf8

#: Bytes of text whose anchors are counted, and whose suffixes are merged, in one group.
BYTES_PER_BUCKET = 32 << 20
#: Bytes of suffixes sorted into one run before they are sent, and of merged ones searched for repeats at once.
BYTES_PER_RUN = 16 << 20
BYTES_PER_SEARCH = 2 << 20
#: Places of an anchor in the corpus up to which its suffixes are merged; beyond, its windows are counted.
MERGED_PLACES = 10_000
_PLACE_BITS = 28


def _hashed(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at every place."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    count = max(len(sums) - length, 0)
    return mixed((sums[length:] - sums[:count]) * down[:count])


def _parts(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping parts of ``data`` and where they begin, such that every string of ``length`` bytes lies in one."""
    for start in range(0, max(len(data) - length + 1, 0), PIECE_BYTES):
        yield start, data[start : start + PIECE_BYTES + length - 1]


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows within rows: their places, first and last windows, and the hashes of their bytes.

    A text longer than a part can have an anchor twice, once for the windows of each part.
    """
    none = np.zeros(0, dtype=np.int64)
    found = [(none, none, none, none.astype(np.uint64))]
    for start, part in _parts(data, length):
        places, first, last, hashes = _anchors(part, np.clip(offsets - start, 0, len(part)), length)
        found.append((places + start, first + start, last + start, hashes))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    own = length // 2
    places = length - own + 1
    inside = np.zeros(len(data), dtype=bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        inside[begin : max(begin, end - length + 1)] = True
    windows = np.flatnonzero(inside)
    if not len(windows):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64)
    hashes = _hashed(data, own)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    order = np.full(-(-len(hashes) // places) * places, np.iinfo(np.uint64).max, dtype=np.uint64)
    order[: len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    grid = order.reshape(-1, places)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    least = (np.minimum(behind[windows], ahead[windows + places - 1]) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (windows[1:] != windows[:-1] + 1)]))
    last = np.concatenate([first[1:], [len(windows)]]) - 1
    return least[first], windows[first], windows[last], hashes[least[first]]


def _packed(part: np.ndarray, parts: int, name: str, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per part that occurs, with the part's values of every column as bytes."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts), "right")
    for k, (begin, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        if begin < end:
            yield pa.RecordBatch.from_arrays([pa.array([k]), *(pa.array([x[order[begin:end]].tobytes()], pa.binary()) for x in columns.values())], names=[name, *columns])


def _by_text(found: DataFrame, parts: int) -> DataFrame:
    """Regroup packed (``keys``, ``spans``) rows: one row per ``text_key`` with the pairs of numbers found for it."""

    def regroup(part: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(part.column("keys").to_pylist()), np.int64)
        spans = np.frombuffer(b"".join(part.column("spans").to_pylist()), np.uint32).reshape(-1, 2)
        order = np.argsort(keys, kind="stable")
        keys, spans = keys[order], spans[order]
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = [*begins[1:], len(keys)]
        return pa.table({"text_key": keys[begins], "spans": pa.array([spans[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary())})

    return found.groupBy("part").applyInArrow(regroup, "text_key long, spans binary")


def _repeated_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """``text_key`` and pairs of the place of an anchor whose bytes occur elsewhere, too, and how often they do in all."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            places, _, _, hashes = anchors(data, offsets, length)
            rows = np.searchsorted(offsets, places, "right") - 1
            columns = {"hashes": hashes, "keys": piece.column("text_key").to_numpy()[rows], "places": (places - offsets[rows]).astype(np.uint32)}
            yield from _packed((hashes % np.uint64(buckets)).astype(np.int64), buckets, "bucket", columns)

    def repeated(bucket: pa.Table) -> pa.Table:
        hashes, keys, places = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), t) for c, t in (("hashes", np.uint64), ("keys", np.int64), ("places", np.uint32)))
        order = np.argsort(hashes)
        begins = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        times = np.diff(np.concatenate([begins, [len(order)]]))
        times = np.repeat(times, times)
        several = order[times > 1]
        spans = np.column_stack([places[several], times[times > 1]]).astype(np.uint32)
        rows = list(_packed(keys[several] % buckets, buckets, "part", {"keys": keys[several], "spans": spans}))
        return pa.Table.from_batches(rows, pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("spans", pa.binary())]))

    dealt = texts.mapInArrow(deal, "bucket long, hashes binary, keys binary, places binary")
    return _by_text(dealt.groupBy("bucket").applyInArrow(repeated, "part long, keys binary, spans binary"), buckets)


def _counted_windows(data: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One of the equal ``windows`` each, with their hash and number, and all that have an equal."""
    hashes = np.zeros(len(windows), dtype=np.uint64)
    for start, part in _parts(data, length):
        here = slice(*np.searchsorted(windows, [start, start + PIECE_BYTES]))
        hashes[here] = _hashed(part, length)[windows[here] - start]
    values, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return windows[first], values, times, windows[times[which] > 1]


def _repeated_windows(hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Places of the hashes that count once by themselves, but more often together with their equals."""
    _, which = np.unique(hashes, return_inverse=True)
    return np.flatnonzero((times == 1) & (np.bincount(which, times)[which] > 1))


def _repeated_spans(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """``text_key`` and the bytes covered by repeated windows, for ``texts`` with their repeated anchors in ``spans``."""

    suffixes, counts = ("shared", "sizes", "rests", "numbers"), ("keys", "spans", "hashes", "times")
    schema = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in (*suffixes, *counts))])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes, int, int, int]] = []
        size = 0

        def runs() -> Iterator[pa.RecordBatch]:
            held.sort()
            buckets_of = np.array([x[0] for x in held])
            ends = np.searchsorted(buckets_of, np.arange(buckets), "right")
            for k, (begin, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                if begin < end:
                    run = held[begin:end]
                    numbers = np.array([x[2:] for x in run], dtype=np.int64)
                    columns = zip(suffixes, (*front_coded([x[1] for x in run]), numbers.tobytes()), strict=True)
                    yield pa.RecordBatch.from_pylist([{"bucket": k, **dict(columns)}], schema)
            held.clear()

        def counted(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, windows: np.ndarray) -> Iterator[pa.RecordBatch]:
            def owned(begin: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
                rows = np.searchsorted(offsets, begin, "right") - 1
                return {"keys": keys[rows], "spans": (np.column_stack([begin, end]) - offsets[rows, None]).astype(np.uint32)}

            one, hashes, times, several = _counted_windows(data, windows, length)
            first = np.diff(several, prepend=-2) != 1
            known = owned(several[first], several[np.append(first[1:], True)[: len(first)]] + length)
            asked = owned(one, one + length) | {"hashes": hashes, "times": times.astype(np.uint32)}
            for part, columns in ((known["keys"] % buckets, known), ((hashes % np.uint64(buckets)).astype(np.int64), asked)):
                for batch in _packed(part, buckets, "bucket", columns):
                    yield pa.RecordBatch.from_pylist(batch.to_pylist(), schema)

        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            places, first, last, hashes = anchors(data, offsets, length)
            rows = np.searchsorted(offsets, places, "right") - 1
            wanted = np.concatenate([np.frombuffer(x, np.uint32).reshape(-1, 2).astype(np.int64) + (o, 0) for x, o in zip(piece.column("spans").to_pylist(), offsets[:-1], strict=True)])
            common = np.isin(places, wanted[wanted[:, 1] > MERGED_PLACES, 0])
            keep = np.isin(places, wanted[:, 0]) & ~common
            whole, keys = data.tobytes(), piece.column("text_key").to_numpy()
            if common.any():
                yield from counted(data, offsets, keys, np.concatenate([np.arange(a, b + 1) for a, b in zip(first[common], last[common], strict=True)]))
            for p, a, b, h, r in zip(*(x[keep].tolist() for x in (places, first, last, hashes, rows)), strict=True):
                held.append((h % buckets, whole[p : b + length] + whole[a:p], p - a, int(keys[r]), a - int(offsets[r])))
                size += b + length - a
                if size > BYTES_PER_RUN:
                    yield from runs()
                    size = 0
        if held:
            yield from runs()

    def merge_suffixes(runs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        columns = [runs.column(c).to_pylist() for c in suffixes]
        numbers = [np.frombuffer(x, np.int64).reshape(-1, 3) for x in columns[3]]
        nexts = [0] * len(numbers)
        strings, before, owners, size = [], None, [], 0
        for same, suffix, run in merged([decoded(*x) for x in zip(*columns[:3], strict=True)]):
            # Equal windows share their anchor, the first bytes of the suffix; with the next anchor, those so far are done.
            if size > BYTES_PER_SEARCH and same < length // 2:
                yield repeats(strings, owners)
                strings, before, owners, size = [], None, [], 0
            back, key, start = numbers[run][nexts[run]].tolist()
            nexts[run] += 1
            if before is None or before[0] != back or same < len(suffix) or len(before[1]) != len(suffix):
                strings.append(suffix[len(suffix) - back :] + suffix[: len(suffix) - back])
                before = back, suffix
                size += len(suffix)
            owners.append((len(strings) - 1, key, start))
        yield repeats(strings, owners)

    def repeats(strings: list[bytes], owners: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Keys of texts and the bytes in them that repeated windows of their strings cover."""
        owner = np.array(owners, dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum([*map(len, strings)])])
        windows = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        of = np.searchsorted(offsets, windows, "right") - 1
        hashes = _hashed(np.frombuffer(b"".join(strings), np.uint8), length)[windows]
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        several = np.zeros(len(windows), dtype=bool)
        several[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] = True
        several |= np.bincount(owner[:, 0], minlength=len(strings))[of] > 1
        hit = np.flatnonzero(several)
        if len(hit):
            breaks = np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (of[hit[1:]] != of[hit[:-1]])])
            begin = windows[hit[breaks]]
            end = windows[hit[np.concatenate([breaks[1:], [True]])]] + length
            string = of[hit[breaks]]
        else:
            begin = end = string = np.zeros(0, dtype=np.int64)
        # Every owner of a string gets the string's spans.
        first, after = np.searchsorted(string, owner[:, 0], "left"), np.searchsorted(string, owner[:, 0], "right")
        times = after - first
        which = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        shift = np.repeat(owner[:, 2] - offsets[owner[:, 0]], times)
        return np.repeat(owner[:, 1], times), np.column_stack([begin[which] + shift, end[which] + shift]).astype(np.uint32)

    def merge(bucket: pa.Table) -> pa.Table:
        found = []
        runs, known, asked = (bucket.filter(x) for x in (pc.field("shared").is_valid(), pc.field("keys").is_valid() & pc.field("hashes").is_null(), pc.field("hashes").is_valid()))
        if runs.num_rows:
            found += merge_suffixes(runs)
        for table in (known, asked):
            keys, spans, hashes, times = (np.frombuffer(b"".join(x or b"" for x in table.column(c).to_pylist()), t) for c, t in zip(counts, (np.int64, np.uint32, np.uint64, np.uint32), strict=True))
            chosen = _repeated_windows(hashes, times) if table is asked else slice(None)
            found.append((keys[chosen], spans.reshape(-1, 2)[chosen]))
        keys, spans = map(np.concatenate, zip(*found, strict=True))
        rows = list(_packed(keys % buckets, buckets, "part", {"keys": keys, "spans": spans}))
        return pa.Table.from_batches(rows, pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("spans", pa.binary())]))

    sent = texts.mapInArrow(send, ", ".join(["bucket long", *(f"{c} binary" for c in (*suffixes, *counts))]))
    return _by_text(sent.groupBy("bucket").applyInArrow(merge, "part long, keys binary, spans binary"), buckets)


def cut_repeats(documents: DataFrame, length: int = 200, digest: Callable | None = None) -> DataFrame:
    """Remove all bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8; a match may overlap itself, lies within one document, and is judged on the texts as
    they came.  Reads ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the bytes that remain, or ``digest`` of that column.  A NULL text counts as
    empty.  Repeated rows are repeats of each other.

    Texts are told apart by 64-bit hashes.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(n_bytes / BYTES_PER_BUCKET))
    texts = documents.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("times"))
    found = _repeated_anchors(texts, length, buckets)
    spans = _repeated_spans(texts.join(found, "text_key"), length, buckets)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            whole, rows = data.tobytes(), []
            for begin, end, times, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), piece.column("times").to_pylist(), piece.column("spans").to_pylist(), strict=True):
                text = whole[begin:end]
                if times > 1 and len(text) >= length:
                    rows.append((len(text), len(text), 1, b""))
                    continue
                kept, at, runs = [], 0, 0
                for a, b in sorted(np.frombuffer(found or b"", np.uint32).reshape(-1, 2).tolist()):
                    if a > at or not runs:
                        kept.append(text[at:a])
                        runs += 1
                    at = max(at, b)
                rest = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(rest), runs, rest))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([piece.column("text_key"), *columns], names=["text_key", "n_bytes", "n_removed", "n_spans", "kept"])

    result = texts.join(spans, "text_key", "left").mapInArrow(cut, "text_key long, n_bytes long, n_removed long, n_spans long, kept binary")
    if digest:
        result = result.withColumn("kept", digest(F.col("kept")))
    return documents.select("doc_id", "text_key").join(result, "text_key").drop("text_key")
