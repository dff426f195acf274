"""Exact top-k search by BM25, shard by shard, with block-max pruning.

The documents are indexed once, in shards of bounded size, and the index is kept for all queries.  A shard lists for each
term the documents that have it.  A few shards are searched first: the scores found there set a threshold for every query.
In the others, the lists of a query's rarer terms are summed for all documents.  Terms of many documents would cost most, so, as in
block-max WAND, they are only added in blocks that could reach the threshold with their largest impacts.  Term statistics are those
of the whole corpus, so the best of all shards are the exact result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.functions.intermediate import Intermediates
from cohortlens.llm.text import BYTE_CODES, non_alphanumeric, pieces, utf8, word_hashes

K1, B = 1.2, 0.75
#: Queries sent to all tasks at once; more are answered in further passes over the index.
QUERIES_PER_PASS = 4_000
#: Queries scored together.
QUERIES_TOGETHER = 250
#: A shard ends at so many documents, or with the piece of text that brings it to so many pairs of document and term.
SHARD_DOCUMENTS, SHARD_PAIRS = 8_192, 2_000_000
#: Lists of terms in more than this share of all documents are copied as they are, shorter ones gathered together.
LONG_LIST = 0.03
#: Documents in a block of a shard.
BLOCK = 64
#: One shard of so many is searched first, for the thresholds.
SHARDS_PER_FIRST = 16
#: Terms in more than this share of all documents are only added where the others leave a chance.
COMMON = 0.05


@dataclass(frozen=True)
class Queries:
    """Queries as rows of term weights: the ids, the sorted terms of all, the share of documents with each, and per query its places in them."""

    ids: list
    terms: np.ndarray
    weights: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray
    places: np.ndarray


def _counts(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row its distinct terms in order and how often each occurs; the rows' offsets and numbers of words."""
    words, offsets = word_hashes(*utf8(text), non_alphanumeric(), BYTE_CODES)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        words[begin:end].sort()
    new = np.ones(len(words), dtype=bool)
    new[1:] = words[1:] != words[:-1]
    new[offsets[:-1][offsets[:-1] < len(words)]] = True
    first = np.flatnonzero(new)
    return words[first], np.diff(np.append(first, len(words))), np.searchsorted(first, offsets), np.diff(offsets)


@dataclass(frozen=True)
class Shard:
    """Documents by term: the sorted terms, where the list of each starts, the documents in it and how often they have the term.

    ``lengths`` has the number of words of every document.
    """

    terms: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


def _inverted(counts: list[tuple]) -> Shard:
    """The shard of documents whose ``_counts`` are given."""
    terms, times, lengths = (np.concatenate([c[k] for c in counts]) for k in (0, 1, 3))
    rows = np.repeat(np.arange(len(lengths)), np.concatenate([np.diff(c[2]) for c in counts]))
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.zeros(0, dtype=np.int64)
    return Shard(terms[starts], np.append(starts, len(terms)), rows[order], times[order], lengths)


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _wide(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64) if count else np.zeros(0, dtype=np.int64)


def _search_shard(shard: Shard, queries: Queries, best: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries, places of documents and scores of all that may be among the best.

    ``best`` holds the best scores of each query so far, the least first, and is brought up to date.
    """
    (count, k), n = best.shape, len(shard.lengths)
    if not len(shard.terms):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    at = np.minimum(np.searchsorted(shard.terms, queries.terms), len(shard.terms) - 1)
    known = shard.terms[at] == queries.terms
    weights = np.zeros(len(shard.terms))
    weights[at[known]] = queries.weights[known]
    impact = (K1 * (1 - B + B * shard.lengths / mean_length))[shard.rows]
    impact += shard.times
    np.divide(shard.times * (K1 + 1), impact, out=impact)
    impact *= np.repeat(weights, np.diff(shard.starts))
    begins, sizes = shard.starts[at], np.where(known, np.diff(shard.starts)[at], 0)

    common = np.flatnonzero(known & (queries.shares > COMMON))
    column = np.full(len(queries.terms), -1)
    column[common] = np.arange(len(common))
    dense = np.zeros((len(common), n))
    for c, (begin, size) in enumerate(zip(begins[common].tolist(), sizes[common].tolist(), strict=True)):
        dense[c, shard.rows[begin : begin + size]] = impact[begin : begin + size]
    single = dense.astype(np.float32)
    blocks = np.arange(0, n, BLOCK)
    largest = np.maximum.reduceat(single, blocks, axis=1)
    listed = known & (queries.shares <= COMMON)
    counter = np.arange(len(impact))

    slack = 1 + 1e-4  # for rounding in single precision
    found = []
    for first in range(0, count, QUERIES_TOGETHER):
        last = min(first + QUERIES_TOGETHER, count)
        wanted = np.zeros((last - first, len(common)), dtype=np.float32)
        scores = np.zeros((last - first, n))
        own = queries.places[queries.offsets[first] : queries.offsets[last]]
        query = np.repeat(np.arange(last - first), np.diff(queries.offsets[first : last + 1]))
        wanted[query[column[own] >= 0], column[own[column[own] >= 0]]] = 1
        query, own = query[listed[own]], own[listed[own]]
        long = queries.shares[own] > LONG_LIST
        short, copied = own[~long], [slice(*x) for x in zip(begins[own[long]].tolist(), (begins[own[long]] + sizes[own[long]]).tolist(), strict=True)]
        of_short, of_copied = (np.searchsorted(query[x], np.arange(last - first + 1)).tolist() for x in (~long, long))
        for q in range(last - first):
            lists = short[of_short[q] : of_short[q + 1]]
            length = sizes[lists]
            which = np.repeat(begins[lists] - np.cumsum(length) + length, length)
            which += counter[: len(which)]
            each = (np.concatenate([x.take(which), *(x[part] for part in copied[of_copied[q] : of_copied[q + 1]])]) for x in (shard.rows, impact))
            scores[q] = np.bincount(*each, n)
        least = best[first:last, 0].copy()
        new = np.flatnonzero(least == 0)
        if len(new) and n > k:
            least[new] = np.partition(scores[new] + wanted[new] @ single, -k, axis=1)[:, -k] / slack
        bounds = (wanted @ largest + np.maximum.reduceat(scores, blocks, axis=1)) * slack
        for b, begin in enumerate(blocks.tolist()):
            opened = np.flatnonzero(bounds[:, b] >= least)
            rare = scores[opened, begin : begin + BLOCK]
            total = rare + wanted[opened] @ single[:, begin : begin + BLOCK]
            query, row = np.nonzero((total * slack >= least[opened, None]) & (total > 0))
            if len(query):
                # Exact scores in double precision, summed term by term in an order that is the same in every shard, so that copies score alike.
                exact = rare[query, row]
                if len(common):
                    exact += np.cumsum(wanted[opened[query]] * dense[:, begin : begin + BLOCK].T[row], axis=1)[:, -1]
                found.append((first + opened[query], begin + row, exact))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    places, rows, exact = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((-exact, places))
    places, rows, exact = places[order], rows[order], exact[order]
    rank = np.arange(len(places)) - np.searchsorted(places, places)
    merged = np.zeros((count, 2 * k))
    merged[:, :k] = best
    merged[places[rank < k], k + rank[rank < k]] = exact[rank < k]
    best[:] = np.sort(merged, axis=1)[:, k:]
    return places, rows, exact


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for every query.

    Terms are runs of letters and digits in lower case; each distinct term of a query counts once.  Reads ``doc_id`` and
    ``text`` of the documents, ``query_id`` and ``text`` of the queries.  Returns ``query_id``, ``rank`` from 1, ``doc_id`` and
    ``score``; equal scores are ordered by ``doc_id``.  Documents without a common term are not returned, so a query
    without terms has no rows.  Repeated documents are
    ranked as often as they came, repeated queries searched once.
    """
    store = Intermediates(documents.sparkSession)
    query_type, doc_type = queries.schema["query_id"].dataType, documents.schema["doc_id"].dataType
    texts = documents.select("doc_id", F.lower("text").alias("text")).where("text IS NOT NULL")
    asked = queries.select("query_id", F.lower("text").alias("text")).where("text IS NOT NULL")

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        ids, counts = [], []

        def written() -> pa.RecordBatch:
            shard = _inverted(counts)
            doc_ids = pa.concat_arrays(ids)
            parts = [shard.terms.tobytes(), *map(_narrow, (np.diff(shard.starts), shard.rows, shard.times, shard.lengths))]
            columns = [pa.array([number % SHARDS_PER_FIRST == 0]), pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids), *(pa.array([x], pa.binary()) for x in parts)]
            return pa.RecordBatch.from_arrays(columns, names=["first", "doc_ids", "terms", "sizes", "rows", "times", "lengths"])

        for piece in pieces(batches):
            for begin in range(0, piece.num_rows, SHARD_DOCUMENTS):
                part = piece.slice(begin, SHARD_DOCUMENTS)
                if sum(map(len, ids)) + part.num_rows > SHARD_DOCUMENTS or sum(len(c[0]) for c in counts) >= SHARD_PAIRS:
                    yield written()
                    number, ids, counts = number + 1, [], []
                ids.append(part.column("doc_id"))
                counts.append(_counts(part.column("text")))
        if ids:
            yield written()

    index = store.save(texts.mapInArrow(build, f"first boolean, doc_ids array<{doc_type.simpleString()}>, terms binary, sizes binary, rows binary, times binary, lengths binary"))

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Shard]]:
        for batch in batches:
            for k in range(batch.num_rows):
                terms, sizes, rows, times, lengths = (batch.column(c)[k].as_py() for c in ("terms", "sizes", "rows", "times", "lengths"))
                doc_ids, terms = batch.column("doc_ids")[k].values, np.frombuffer(terms, np.uint64)
                starts = np.concatenate([[0], np.cumsum(_wide(sizes, len(terms)))])
                yield doc_ids, Shard(terms, starts, _wide(rows, int(starts[-1])), _wide(times, int(starts[-1])), _wide(lengths, len(doc_ids)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in shards(batches):
            names, times = np.append(shard.terms.view(np.int64), [0, 1]), np.append(np.diff(shard.starts), [len(shard.lengths), shard.lengths.sum()])
            total = np.arange(len(names)) >= len(names) - 2
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total), pa.array(times)], names=["term", "total", "n"])

    counted = store.save(index.mapInArrow(count, "term long, total boolean, n long").groupBy("term", "total").agg(F.sum("n").alias("n")))
    totals = {r["term"]: r["n"] for r in counted.where("total").collect()}
    n_documents, mean_length = totals.get(0, 0), max(totals.get(1, 0) / max(totals.get(0, 0), 1), 1e-9)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            terms, _, offsets, _ = _counts(piece.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms.view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece.column("query_id"), lists], names=["query_id", "terms"])

    vectors = store.save(asked.mapInArrow(read, f"query_id {query_type.simpleString()}, terms array<long>").distinct())
    passes = math.ceil(vectors.count() / QUERIES_PER_PASS)

    def search(block: Queries, thresholds: np.ndarray):
        ids = pa.array(block.ids, to_arrow_type(query_type))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = np.repeat(thresholds[:, None], k, axis=1)
            for doc_ids, shard in shards(batches):
                places, rows, scores = _search_shard(shard, block, best, mean_length)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(places)), doc_ids.take(pa.array(rows)), pa.array(scores)], names=["query_id", "doc_id", "score"])

        return run

    schema = f"query_id {query_type.simpleString()}, doc_id {doc_type.simpleString()}, score double"
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    results = [documents.sparkSession.createDataFrame([], schema).select("query_id", F.lit(0).alias("rank"), "doc_id", "score")]
    for part in range(passes):
        # What comes to the driver is bounded by the queries of a pass.
        chosen = vectors.where(F.pmod(F.xxhash64("query_id", "terms"), F.lit(passes)) == part)
        frequency = counted.where("NOT total").join(chosen.select(F.explode("terms").alias("term")).distinct(), "term").select("term", "n").toArrow()
        rows = chosen.toArrow()
        if not frequency.num_rows:
            continue
        terms, n = frequency.column("term").to_numpy().view(np.uint64), frequency.column("n").to_numpy()
        order = np.argsort(terms)
        lists = pa.concat_arrays(rows.column("terms").chunks)
        weights = np.log1p((n_documents - n[order] + 0.5) / (n[order] + 0.5))
        offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        own = lists.flatten().to_numpy().view(np.uint64)
        place = np.minimum(np.searchsorted(terms[order], own), len(terms) - 1)
        known = terms[order][place] == own
        offsets = np.concatenate([[0], np.cumsum(known)])[offsets]
        block = Queries(rows.column("query_id").to_pylist(), terms[order], weights, n[order] / n_documents, offsets, place[known])
        first = store.save(index.where("first").mapInArrow(search(block, np.zeros(len(block.ids))), schema).withColumn("rank", rank).where(F.col("rank") <= k).drop("rank"))
        # The k-th best score of some documents is no higher than that of all.
        least = {r["query_id"]: r["score"] for r in first.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(F.col("n") == k).collect()}
        others = index.where("NOT first").mapInArrow(search(block, np.array([least.get(i, 0.0) for i in block.ids])), schema)
        found = first.unionByName(others).withColumn("rank", rank).where(F.col("rank") <= k)
        results.append(store.save(found.select("query_id", "rank", "doc_id", "score")))
        store.free(first)
    store.free(index, counted, vectors)
    return reduce(DataFrame.unionByName, results)
