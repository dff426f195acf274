"""Benchmark decontamination: test items found inside documents by MinHash containment.

A short item hardly shows in the MinHash of a long document, so both are cut to size.
Items are partitioned by their number of shingles into classes that double.  For a class of
items with up to S shingles, every document is cut into blocks of S shingles, and two adjacent
blocks form a window: wherever an item stands, some window holds it whole, and the item makes
up enough of it for their MinHash values to agree somewhere.  Windows that agree with an item
in any hash are checked by counting the item's shingles in the document exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.llm.text import BYTE_CODES, distinct, mixed, non_alphanumeric, pieces, shingle_hashes, utf8, word_hashes

#: Hash functions per window.  At a containment of 0.8 an item fills a fifth of its window at least.
HASHES = 32
#: Characters of items searched for in one pass over the documents; more are searched in further passes.
ITEM_CHARACTERS_PER_PASS = 8_000_000

_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Items:
    """Benchmark items with their shingles, and per size class and hash the sorted MinHash values and their items."""

    ids: list
    shingles: np.ndarray
    offsets: np.ndarray
    classes: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def _shingles(text: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    words = word_hashes(*utf8(text), non_alphanumeric(), BYTE_CODES)
    return shingle_hashes(*words, length, whole_if_short=False)


def index_items(ids: list, text: pa.Array, length: int) -> Items:
    shingles, offsets = distinct(*_shingles(text, length))
    sizes = np.diff(offsets)
    size_class = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    classes = {}
    for size in np.unique(size_class[sizes > 0]).tolist():
        members = np.flatnonzero((size_class == size) & (sizes > 0))
        slots = 64 << len(members).bit_length()
        classes[size] = []
        for factor in _FACTORS:
            least = np.array([(shingles[offsets[k] : offsets[k + 1]] * factor).min() for k in members])
            order = np.argsort(least)
            seen = np.zeros(slots, dtype=bool)
            seen[least & np.uint64(slots - 1)] = True
            classes[size].append((least[order], members[order], seen))
    return Items(ids, shingles, offsets, classes)


def _block_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` start within rows given by ``offsets``, and the offsets of the rows' blocks."""
    counts = -(-np.diff(offsets) // size)
    blocks = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(blocks[-1]) - np.repeat(blocks[:-1], counts)
    return np.repeat(offsets[:-1], counts) + within * size, blocks


def find_items(text: pa.Array, items: Items, length: int, containment: float) -> list[tuple[int, int, int]]:
    """(row, item, shared shingles) of all texts with at least ``containment`` of an item's shingles."""
    shingles, offsets = _shingles(text, length)
    if not len(shingles) or not items.classes:
        return []
    grid = {}
    at = offsets
    last = 1
    for size in sorted(items.classes):
        starts, at = _block_starts(at, size // last)
        grid[size], last = (starts, at), size
    found: set[tuple[int, int]] = set()
    for k, factor in enumerate(_FACTORS):
        least = shingles * factor
        for size, (starts, blocks) in grid.items():
            least = np.minimum.reduceat(least, starts)
            window = least.copy()
            window[:-1] = np.minimum(least[:-1], least[1:])
            ends = blocks[1:][np.diff(blocks) > 0] - 1
            window[ends] = least[ends]
            values, members, seen = items.classes[size][k]
            maybe = np.flatnonzero(seen[window & np.uint64(len(seen) - 1)])
            if not len(maybe):
                continue
            first, end = np.searchsorted(values, window[maybe], "left"), np.searchsorted(values, window[maybe], "right")
            rows = np.searchsorted(blocks, maybe, "right") - 1
            for j in np.flatnonzero(first < end):
                found.update((int(rows[j]), int(item)) for item in members[first[j] : end[j]])
    result, row_before, own = [], -1, None
    for row, item in sorted(found):
        if row != row_before:
            row_before, own = row, np.sort(shingles[offsets[row] : offsets[row + 1]])
        wanted = items.shingles[items.offsets[item] : items.offsets[item + 1]]
        shared = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
        if shared >= containment * len(wanted) - 1e-9:
            result.append((row, item, shared))
    return result


def _passes(benchmark: DataFrame, length: int) -> Iterator[Items]:
    """The benchmark in parts of bounded size, each ready to be searched for."""
    items = benchmark.select("item_id", F.lower("text").alias("text")).where("text IS NOT NULL")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(characters / ITEM_CHARACTERS_PER_PASS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        yield index_items(rows.column("item_id").to_pylist(), pa.concat_arrays(rows.column("text").chunks or [pa.array([], pa.string())]), length)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, length: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Words are runs of letters and digits in lower case.  A document contains an item if it has
    at least ``containment`` of the item's distinct shingles of ``length`` words.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the benchmark.
    Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` (of the item) and ``containment``.
    A NULL text, or one of fewer than ``length`` words, neither contains an item nor is found.
    Repeated rows on either side give repeated pairs.  An item whose shingles are scattered over
    a document instead of standing together may be missed.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.lower("text").alias("text")).where("text IS NOT NULL")
    schema = f"doc_id {doc_type}, item_id {item_type}, n_shared long, n_shingles long"

    def search(items: Items):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                found = find_items(piece.column("text"), items, length, containment)
                if found:
                    rows, places, shared = map(list, zip(*found, strict=True))
                    sizes = np.diff(items.offsets)[places]
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("doc_id").take(pa.array(rows)), pa.array([items.ids[k] for k in places], id_type), pa.array(shared), pa.array(sizes)],
                        names=["doc_id", "item_id", "n_shared", "n_shingles"],
                    )

        return run

    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = documents.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark, length):
        found = found.unionByName(texts.mapInArrow(search(items), schema))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, length: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    def clean(items: Items):
        @F.arrow_udf("boolean")
        def check(texts: pa.Array) -> pa.Array:
            kept = [np.zeros(0, dtype=bool)]
            for piece in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])]):
                kept.append(np.ones(piece.num_rows, dtype=bool))
                kept[-1][[row for row, _, _ in find_items(piece.column("text"), items, length, containment)]] = False
            return pa.array(np.concatenate(kept))

        return check

    for items in _passes(benchmark, length):
        documents = documents.where(clean(items)(F.lower("text")))
    return documents
