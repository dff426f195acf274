"""Exact Jaccard join of documents on their word shingles, as a metric-space join.

The Jaccard distance ``1 - |A and B| / |A or B|`` is a metric.  The join uses that in
five steps, none of which compares all pairs of a group row by row:

1. Every document becomes the set of its hashed shingles; equal sets are one class.
2. *Support*: a set can only be within reach of another if enough of its shingles occur
   in other sets at all.  One distributed count of shingles settles that, and nearly all
   documents without a near copy end here.
3. *Regions*: each of the rarest shingles of a set names a pivot, the least set that
   has it among its own rarest.  Two sets within reach share such a shingle, so they meet in a
   pivot's region.
4. *Pivots*: every set is compared with one of its pivots.  The links found join most sets of a region, and
   a region whose sets are all joined is done.
5. *Windows*: the others are cut into rings as wide as the allowed distance.  By
   the triangle inequality only sets in the same or in neighbouring rings can be within
   reach, so each ring is joined with a copy of the ring inside it.  Sets that are joined already are not compared
   again.  The rest is cut into blocks, and every two blocks that need it meet in some task.  Near their pivot, sets
   are sent as what differs from it: two sets differ from each other where their differences from the pivot do.

Only links that connect a region are handed on, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.intermediate import Intermediates
from cohortlens.llm.links import connected, saved
from cohortlens.llm.text import distinct, lowered_codes, mixed, pieces, shingle_hashes, utf8, white_space, word_hashes

#: Shingles counted together in one group of the support count.
SHINGLES_PER_BUCKET = 2_000_000
#: Sets in a block; two blocks are compared at once.
SETS_PER_BLOCK = 2_000
#: Sets of a region compared with their pivot in one task.
SETS_PER_PIVOT = 5_000
#: Sets up to this distance from their pivot are sent as their difference from it, at most twice their own size.
NEAR_PIVOT = 2 / 3
#: Bits of the filter that drops texts without a possible near copy (16 MB).
FILTER_BITS = 1 << 27
_LOW_BITS = 40


def _sets(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the batches with their rows' shingle sets, offsets and 64-bit set ids."""
    separators, codes = white_space(), lowered_codes()
    for piece in pieces(batches):
        shingles, offsets = distinct(*shingle_hashes(*word_hashes(*utf8(piece.column("text")), separators, codes), length))
        sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
        np.cumsum(mixed(shingles), out=sums[1:])
        sizes = np.diff(offsets)
        ids = mixed(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        yield piece, shingles, offsets, ids


def shingle_sets(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``set_id`` (NULL for an empty set) per row of ``documents``."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, offsets, ids in _sets(batches, length):
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), pa.array(sizes), pa.array(ids, mask=sizes == 0)],
                names=["doc_id", "text_key", "n_shingles", "set_id"],
            )

    return documents.mapInArrow(sign, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, set_id long")


def _unpacked_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles, offsets and ids of the sets in batches with the columns ``set_id`` and ``shingles``."""
    for batch in batches:
        lists = batch.column("shingles")
        yield lists.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), batch.column("set_id").to_numpy()


def supported_sets(rows: DataFrame, read: Callable, percent: int, n_shingles: int, whole: bool = False) -> DataFrame:
    """``set_id`` of all sets that share enough of their shingles with other sets.

    ``read`` turns the batches of ``rows`` into shingles, offsets and ids of sets.  With ``whole`` all shingles are
    counted.  Else it is only the smallest, which costs less and keeps some sets more: a set within reach of another lacks at most ``a`` of its own shingles there, the allowed share.  So of its ``2 a + 1`` smallest shingles more than half occur elsewhere, and by the order of
    the hashes they are early in those sets, too: only that part of every set has to be counted.

    Shingles are dealt by hash to buckets of bounded size and sent packed, seven bytes
    each.  Only 39 bits of a shingle travel; a clash can keep a set too many, which the
    later steps drop, but never lose one.
    """
    buckets = max(1, math.ceil(n_shingles / SHINGLES_PER_BUCKET))
    parts = max(1, math.ceil(buckets / 16))

    def packed(tokens: list, rows: list, ids: list, needed: list) -> Iterator[pa.RecordBatch]:
        all_tokens, all_rows = np.concatenate(tokens), np.concatenate(rows)
        all_ids, all_needed = np.array(ids, dtype=np.int64), np.array(needed, dtype=np.int32)
        bucket = (all_tokens >> np.uint64(_LOW_BITS)) % np.uint64(buckets)
        bucket = bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        low = all_tokens[order].view(np.uint8).reshape(-1, 8)[:, : _LOW_BITS // 8]
        all_rows = all_rows[order]
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        place = np.zeros(len(all_ids), dtype=np.uint16)
        for b, (begin, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
            if begin < end:
                present = np.flatnonzero(np.bincount(all_rows[begin:end], minlength=len(all_ids)))
                place[present] = np.arange(len(present))
                columns = [low[begin:end], place[all_rows[begin:end]], all_ids[present], all_needed[present]]
                yield pa.RecordBatch.from_arrays([pa.array([b]), *(pa.array([x.tobytes()], pa.binary()) for x in columns)], names=["bucket", "tokens", "places", "ids", "needed"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        tokens, rows, ids, needed, held = [], [], [], [], 0
        for shingles, offsets, found in read(batches):
            for k, set_id in enumerate(found.tolist()):
                size = int(offsets[k + 1] - offsets[k])
                if not size or set_id in seen:
                    continue
                seen.add(set_id)
                lacks = size * (100 - percent) // 100
                largest = size * 100 // percent
                sent = size if whole else min(size, 2 * (largest * (100 - percent) // 100) + 1 + lacks)
                decide = size if whole else min(size, 2 * lacks + 1)
                own = shingles[offsets[k] : offsets[k] + sent] & ~np.uint64(1)
                own[:decide] |= np.uint64(1)  # the last bit tells the shingles that decide
                tokens.append(own)
                rows.append(np.full(sent, len(ids), dtype=np.uint16))
                ids.append(set_id)
                needed.append(decide - lacks)
                held += sent
                if held >= SHINGLES_PER_BUCKET or len(ids) == 1 << 16:
                    yield from packed(tokens, rows, ids, needed)
                    tokens, rows, ids, needed, held = [], [], [], [], 0
        if ids:
            yield from packed(tokens, rows, ids, needed)

    def shared(bucket: pa.Table) -> pa.Table:
        tokens, rows, ids, needed, held = [], [], [], [], 0
        for t, p, i, n in zip(*(bucket.column(c).to_pylist() for c in ("tokens", "places", "ids", "needed")), strict=True):
            wide = np.zeros((len(t) * 8 // _LOW_BITS, 8), dtype=np.uint8)
            wide[:, : _LOW_BITS // 8] = np.frombuffer(t, dtype=np.uint8).reshape(-1, _LOW_BITS // 8)
            tokens.append(wide.reshape(-1).view(np.uint64))
            rows.append(np.frombuffer(p, dtype=np.uint16).astype(np.int64) + held)
            ids.append(np.frombuffer(i, dtype=np.int64))
            needed.append(np.frombuffer(n, dtype=np.int32))
            held += len(ids[-1])
        all_ids, first, same = np.unique(np.concatenate(ids), return_index=True, return_inverse=True)
        all_tokens, owners = np.concatenate(tokens), same[np.concatenate(rows)]
        order = np.argsort(all_tokens)
        all_tokens, owners = all_tokens[order], owners[order]
        decides, all_tokens = (all_tokens & np.uint64(1)).astype(bool), all_tokens >> np.uint64(1)
        begins = np.flatnonzero(np.concatenate([[True], all_tokens[1:] != all_tokens[:-1]]))
        several = np.minimum.reduceat(owners, begins) != np.maximum.reduceat(owners, begins)
        found = np.bincount(owners[np.repeat(several, np.diff([*begins, len(owners)])) & decides], minlength=len(all_ids))
        part = np.where(found > 0, all_ids % parts, -1)
        chosen = [np.flatnonzero(part == k) for k in range(parts)]
        columns = [all_ids, np.concatenate(needed)[first], found.astype(np.int32)]
        return pa.table([pa.array(range(parts), pa.int64()), *(pa.array([x[c].tobytes() for c in chosen], pa.binary()) for x in columns)], names=["part", "ids", "needed", "found"])

    def total(part: pa.Table) -> pa.Table:
        ids, needed, found = (np.frombuffer(b"".join(part.column(c).to_pylist()), dtype=t) for c, t in (("ids", np.int64), ("needed", np.int32), ("found", np.int32)))
        sets, first, same = np.unique(ids, return_index=True, return_inverse=True)
        return pa.table({"set_id": sets[np.bincount(same, found, minlength=len(sets)) >= needed[first]]})

    dealt = rows.mapInArrow(deal, "bucket long, tokens binary, places binary, ids binary, needed binary")
    counted = dealt.groupBy("bucket").applyInArrow(shared, "part long, ids binary, needed binary, found binary")
    return counted.groupBy("part").applyInArrow(total, "set_id long")


def _with_group(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """``rows`` with the group of the set in column ``node``, itself if it is linked with none."""
    found = groups.select(F.col("node").alias(node), F.col("root").alias(name))
    return rows.join(found, node, "left").withColumn(name, F.coalesce(name, node))


def _rings(percent: int) -> tuple[float, int]:
    """The width of a ring, with a little room for rounding, and the last ring compared by differences from its pivot."""
    width = 1 - percent / 100 + 1e-9
    return width, math.floor(NEAR_PIVOT / width) - 1


def _measured(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` (``pivot``, ``set_id``) with the ring each is at ``home`` in, 0 if it links with the pivot.

    ``size`` is that of the set; ``differs`` has the shingles that only one of set and pivot has, and is NULL in far rings.
    """
    parts = members.groupBy("pivot").agg(F.ceil(F.count("*") / SETS_PER_PIVOT).cast("int").alias("parts"))
    own = members.join(parts, "pivot").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int")).drop("parts")
    pivots = sets.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("pivot_shingles")).join(parts, "pivot")
    pivots = pivots.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    both = own.join(sets, "set_id").join(pivots, ["pivot", "part"])
    common, size = F.size(F.array_intersect("shingles", "pivot_shingles")), F.size("shingles")
    both = both.withColumn("common", common).withColumn("either", size + F.size("pivot_shingles") - F.col("common"))
    width, last = _rings(percent)
    ring = F.floor((1 - F.col("common") / F.col("either")) / width).cast("int")
    home = F.when(F.col("common") * 100 >= F.col("either") * percent, 0).otherwise(F.greatest(ring, F.lit(1)))
    differs = F.concat(F.array_except("shingles", "pivot_shingles"), F.array_except("pivot_shingles", "shingles"))
    return both.withColumn("home", home).select("pivot", "set_id", "home", size.alias("size"), F.when(F.col("home") <= last, differs).alias("differs"))


def set_links(sets: DataFrame, percent: int, store: Intermediates) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets within reach of each other.

    ``sets`` has ``set_id`` and ``shingles``, a sorted array of distinct longs.  Not every
    pair is returned, but the links join two sets exactly when a chain of pairs does.  They read tables in ``store``.
    """
    # Sets within reach share one of their first shingles in any common order.  With the rarest first, a passage that many
    # unrelated documents quote names no region of theirs.
    size = F.size("shingles")
    shared = sets.select("set_id", F.explode("shingles").alias("shingle"))
    counts = shared.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    rarest = shared.join(counts, "shingle").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("rarest"))
    rarest = rarest.join(sets.select("set_id", F.ceil(size * percent / 100).cast("int").alias("common")), "set_id")
    prefix = F.slice("rarest", 1, F.greatest(F.size("rarest") - F.col("common") + 1, F.lit(0)))
    postings = store.save(rarest.select("set_id", F.explode(prefix["shingle"]).alias("shingle")))
    pivots = postings.groupBy("shingle").agg(F.min("set_id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = store.save(postings.join(pivots, "shingle").where("set_id <> pivot").select("pivot", "set_id").distinct())

    def near(measured: DataFrame) -> DataFrame:
        return measured.where("home = 0").select(F.col("pivot").alias("a"), F.col("set_id").alias("b"))

    first = store.save(_measured(members.groupBy("set_id").agg(F.min("pivot").alias("pivot")), sets, percent))
    groups = connected(near(first))
    apart = _with_group(_with_group(members, groups, "set_id", "own"), groups, "pivot", "of_pivot").where("own <> of_pivot")
    apart = store.save(apart.select("pivot").distinct())
    others = members.join(apart, "pivot", "left_semi").join(first.select("pivot", "set_id"), ["pivot", "set_id"], "left_anti")
    others = store.save(_measured(others, sets, percent))
    groups = connected(near(first).unionByName(near(others)))
    far = others.unionByName(first.join(apart, "pivot", "left_semi"))

    rings = _with_group(far.select("pivot", "set_id", "home"), groups, "set_id", "own")
    inner = rings.withColumn("ring", F.explode(F.array("home", F.col("home") + 1)))
    sizes = inner.groupBy("pivot", "ring", "own").agg(F.count("*").alias("n"), F.count_if(F.col("home") == F.col("ring")).alias("n_home"))
    sizes = sizes.groupBy("pivot", "ring").agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"), F.sum("n_home").alias("n_home"))
    # Sets of the largest group, the main one, are compared with all others, but not with each other.
    blocks = (F.ceil(F.col(c) / SETS_PER_BLOCK).cast("int") for c in ("n_main", "n_rest"))
    sizes = sizes.withColumn("n_rest", F.col("n") - F.col("n_main")).where("n_home > 0 AND n_rest > 0").select("pivot", "ring", "main", *(b.alias(c) for b, c in zip(blocks, ("mains", "rests"), strict=True)))
    windows = inner.join(sizes, ["pivot", "ring"])

    def block(count: str):
        return F.pmod(F.xxhash64("set_id"), count).cast("int")

    def meeting(among: bool, low, high):
        return F.struct(F.lit(among).alias("among"), low.alias("low"), high.alias("high"))

    every_main, every_rest = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("mains", "rests"))
    of_main = F.transform(every_rest, lambda k: meeting(False, block("mains"), k))
    of_rest = F.concat(F.transform(every_main, lambda k: meeting(False, k, block("rests"))), F.transform(every_rest, lambda k: meeting(True, F.least(k, block("rests")), F.greatest(k, block("rests")))))
    windows = store.save(windows.select("pivot", "ring", "set_id", F.inline(F.when(F.col("own") == F.col("main"), of_main).otherwise(of_rest))))
    _, last = _rings(percent)
    by_difference = windows.where(F.col("ring") <= last).join(far.drop("home"), ["pivot", "set_id"])
    by_set = windows.where(F.col("ring") > last).join(sets.select("set_id", size.alias("size"), F.col("shingles").alias("differs")), "set_id")

    def compare(window: pa.Table) -> pa.Table:
        ids, sizes = window.column("set_id").to_numpy(), window.column("size").to_numpy().astype(np.int64)
        shingles = window.column("differs").combine_chunks()
        sent = np.diff(shingles.offsets.to_numpy()).astype(np.int64)
        _, column, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), sent)
        several = times[column] > 1
        row, column = row[several], (np.cumsum(times > 1) - 1)[column[several]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(ids), len(ids)), dtype=np.float32)
        width = 1024
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            begin, end = np.searchsorted(column, [first, first + width])
            has = np.zeros((len(ids), width), dtype=np.float32)
            has[row[begin:end], column[begin:end] - first] = 1
            both += has @ has.T
        near = np.zeros(both.shape, dtype=bool)
        for k in range(len(ids)):
            total, apart = sizes[k] + sizes, sent[k] + sent - 2 * both[k].astype(np.int64)
            near[k] = (total - apart) * 100 >= (total + apart) * percent  # twice the shingles in both, and in either
        del both
        links, left = [], np.ones(len(ids), dtype=bool)
        for start in range(len(ids)):
            if left[start]:
                left[start] = False
                reached = [start]
                for k in reached:
                    new = np.flatnonzero(near[k] & left)
                    left[new] = False
                    reached += new.tolist()
                links += [(start, k) for k in reached[1:]]
        pairs = ids[np.array(links, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    found = by_difference.unionByName(by_set).groupBy("pivot", "ring", "among", "low", "high").applyInArrow(compare, "a long, b long")
    return near(first).unionByName(near(others)).unionByName(found)


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` is in ``keys``, with a few others, and the rest.

    The keys go to all tasks as a Bloom filter with one hash, of ``FILTER_BITS`` at most, so no row is moved.
    """
    bits = min(FILTER_BITS, 256 * max(keys.count(), 128))
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    marks = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    place = F.pmod(F.xxhash64(rows[key]), F.lit(bits)) + 1
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(marks["marks"], (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == marks["bucket"], "left")
    there = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    columns = [rows[c] for c in rows.columns]
    return found.where(there).select(*columns), found.where(~there).select(*columns)


def possibly_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, and a few others."""
    return split_by_keys(rows, keys, key)[0]


def jaccard_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by a word-shingle similarity of ``percent`` % or more.

    Words are runs of characters other than white space, with A to Z in lower case; a
    document's set holds its distinct runs of ``length`` words, or its whole sequence of
    words if it has fewer.  Two documents link when their sets' Jaccard similarity is at
    least ``percent`` / 100, compared in whole numbers.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links.  A NULL or empty text, or one of white space only, has an empty set and is a group
    of its own.  Repeated rows are returned as often as they came.  A NULL ``doc_id`` is never
    the smallest; a group without any other has a NULL ``component_id``.

    Sets are told apart by 64-bit ids: among ten billion documents about three unrelated
    pairs would be taken for equal.
    """
    store = Intermediates(documents.sparkSession)
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = store.save(shingle_sets(documents, length))
    n_shingles = signed.agg(F.sum("n_shingles")).first()[0] or 0

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, shingles, offsets, ids in _sets(batches, length):
            yield shingles, offsets, ids

    supported = supported_sets(documents.select("text"), read, percent, n_shingles)
    samples = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    chosen = samples.join(supported, "set_id", "left_semi").select("text_key")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, shingles, offsets, ids in _sets(batches, length):
            new = [k for k, set_id in enumerate(ids.tolist()) if not (set_id in seen or seen.add(set_id))]
            if new:
                arrays = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[new]), arrays.take(pa.array(new))], names=["set_id", "shingles"])

    chosen = store.save(chosen)
    # The few other texts that pass the filter have no support and are dropped with the next count.
    texts = possibly_in(documents, chosen, "text_key").select("text")
    unpacked = texts.mapInArrow(unpack, "set_id long, shingles array<long>")
    candidates = store.save_by(unpacked.groupBy("set_id").agg(F.first("shingles").alias("shingles")).withColumn("shingles", F.array_sort("shingles")), "set_id")
    n_shingles = candidates.agg(F.sum(F.size("shingles"))).first()[0] or 0
    supported = store.save(supported_sets(candidates, _unpacked_sets, percent, n_shingles, whole=True))
    sets = store.save_by(candidates.join(supported, "set_id", "left_semi"), "set_id")
    store.free(chosen, candidates, supported)
    compared = Intermediates(documents.sparkSession)
    roots = connected(set_links(sets, percent, compared)).select(F.col("node").alias("set_id"), "root")
    compared.free()
    store.free(sets)

    firsts = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_set = rooted.join(groups, "root").select("set_id", "component_id")
    joined = signed.join(of_set, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))


def without_near_copies(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of ``jaccard_groups``, with all its columns.

    The document with the smallest ``doc_id`` stays, once if it came repeatedly.  Documents without words are
    no copies of each other and all stay, and so do those without a ``doc_id``.
    """
    groups = jaccard_groups(documents, length, percent)
    gone = saved(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct())
    twice = groups.where("doc_id = component_id AND n_shingles > 0").groupBy("doc_id").count().where("count > 1")
    repeated = saved(twice.select(F.col("doc_id").alias("twice")))
    # Most documents are neither gone nor repeated and stay where they are.
    some, others = split_by_keys(documents, gone.union(repeated).toDF("doc_id"), "doc_id")
    kept = some.join(gone, some["doc_id"] == gone["gone"], "left_anti")
    if repeated.isEmpty():
        return others.unionByName(kept)
    once = kept.join(repeated, kept["doc_id"] == repeated["twice"], "left_semi").dropDuplicates(["doc_id"])
    kept = kept.join(repeated, kept["doc_id"] == repeated["twice"], "left_anti").unionByName(once)
    return others.unionByName(kept)
