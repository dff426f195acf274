"""Byte-level BPE: texts to token ids and back.

The bytes of a word start as one token each.  Then the adjacent pair whose joined bytes
have the lowest rank in the vocabulary is merged, the leftmost of equals first, until
no pair is in the vocabulary.  A segment tree over the byte positions holds the least
(rank, position) of every range, so that a merge costs a few updates of logarithmic length
even in a word of a million bytes, instead of another look at all its pairs.

Words of ordinary length are merged together: the trees of all words new to a worker are
the rows of one array, and each step does one merge in every word that still has one.  A worker process remembers
words, and stretches of text between two spaces, from task to task.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import pieces

#: How texts are cut into words before their bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, and stretches between spaces, whose ids a worker remembers before it starts anew.  Spark keeps its workers, so
#: the memory for them is also missing in the queries that follow.
REMEMBERED_WORDS = 700_000
#: Longest words, in bytes, that are merged together and remembered.  Longer ones have a tree of their own each.
SHORT_BYTES = 64
#: Short words merged at a time, so that their trees stay in a processor's cache.
MERGED_TOGETHER = 2_000

_NONE = 1 << 62
#: What this process remembers, by vocabulary and pattern.
_REMEMBERED: dict[str, tuple[dict[str, bytes], dict[str, bytes], dict[str, bytes]]] = {}
#: A space within a longer run of white space.
_INNER_SPACE = re.compile(r"\s \s")


def _memory(name: str) -> tuple[dict[str, bytes], dict[str, bytes], dict[str, bytes]]:
    """Token ids by word, by stretch after a space, and by stretch at the beginning of a text."""
    return _REMEMBERED.setdefault(name, ({}, {}, {}))


def _name(ranks: dict[bytes, int], pattern: str) -> str:
    return hashlib.sha256(repr((pattern, sorted(ranks.items()))).encode()).hexdigest()


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: base64 of a token's bytes and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    leaves = 1 << (size - 1).bit_length()
    following = list(range(1, size + 1))
    previous = list(range(-1, size - 1))
    tree = [_NONE] * (2 * leaves)

    def pair(left: int) -> int:
        """Rank of the pair of live tokens that starts at ``left``, with the position to order equals."""
        middle = following[left]
        if middle >= size:
            return _NONE
        rank = ranks.get(word[left : following[middle]])
        return _NONE if rank is None else rank << 32 | left

    for k in range(size - 1):
        tree[leaves + k] = pair(k)
    for k in range(leaves - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def update(position: int, value: int) -> None:
        node = leaves + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] < _NONE:
        left = tree[1] & 0xFFFFFFFF
        gone = following[left]
        following[left] = following[gone]
        if following[gone] < size:
            previous[following[gone]] = left
        update(gone, _NONE)
        update(left, pair(left))
        if previous[left] >= 0:
            update(previous[left], pair(previous[left]))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : following[at]]])
        at = following[at]
    return ids


@dataclass(frozen=True)
class Pairs:
    """The token of every byte, and the pairs that join to another token: sorted ``left << 32 | right``, and the joined token."""

    single: np.ndarray
    keys: np.ndarray
    joined: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined token of each pair; ``_NONE`` where there is none or a side is negative."""
        wanted = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[place] == wanted) & (left >= 0), self.joined[place], _NONE)


def joining_pairs(ranks: dict[bytes, int]) -> Pairs:
    """All pairs of a vocabulary, from the ways to cut its tokens in two."""
    cuts = ((ranks.get(token[:k]), ranks.get(token[k:]), rank) for token, rank in ranks.items() for k in range(1, len(token)))
    found = np.array([(left << 32 | right, rank) for left, right, rank in cuts if left is not None and right is not None], dtype=np.int64)
    found = found.reshape(-1, 2)[np.argsort(found.reshape(-1, 2)[:, 0])]
    return Pairs(np.array([ranks[bytes([k])] for k in range(256)]), np.append(found[:, 0], _NONE), np.append(found[:, 1], _NONE))


def merge_together(words: list[bytes], pairs: Pairs) -> list[bytes]:
    """The token ids of each word as packed 32-bit numbers; as ``merge_bytes``, for many words of similar length."""
    sizes = np.array([*map(len, words)])
    leaves = 1 << max(1, int(sizes.max() - 1).bit_length())
    rows = np.arange(len(words))
    # The column after the last position stands for the end of the word and never holds a token.
    tokens = np.full((len(words), leaves + 1), -1)
    tokens[:, :leaves] = pairs.single[np.array(words, dtype=f"S{leaves}").view(np.uint8).reshape(-1, leaves)]
    tokens[np.arange(leaves + 1) >= sizes[:, None]] = -1
    following = np.tile(np.arange(1, leaves + 2), (len(words), 1))
    previous = np.tile(np.arange(-1, leaves), (len(words), 1))

    def pair(left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        rank = pairs.ranks(left, right)
        return np.where(rank == _NONE, _NONE, rank << 32 | position)

    tree = np.full((len(words), 2 * leaves), _NONE)
    row, position = np.nonzero(tokens[:, 1:] >= 0)
    tree[row, leaves + position] = pair(tokens[row, position], tokens[row, position + 1], position)
    for k in range(leaves - 1, 0, -1):
        tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
    while True:
        rows = rows[tree[rows, 1] < _NONE]
        if not len(rows):
            break
        left, merged = tree[rows, 1] & 0xFFFFFFFF, tree[rows, 1] >> 32
        gone = following[rows, left]
        after = following[rows, gone]
        following[rows, left], previous[rows, after] = after, left
        tokens[rows, left], tokens[rows, gone] = merged, -1
        # Without a token before it, the place of the merged one is taken, which has no pair any more.
        before = previous[rows, left]
        before = np.where(before < 0, gone, before)
        tree[rows, leaves + gone] = _NONE
        tree[rows, leaves + left] = pair(merged, tokens[rows, after], left)
        tree[rows, leaves + before] = pair(tokens[rows, before], merged, before)
        nodes = leaves + np.stack([left, gone, before])
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
    live = tokens >= 0
    ids = tokens[live].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
    return [ids[begin:end] for begin, end in zip([0, *ends], ends, strict=False)]


def encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A function from a string column to its token ids, ``array<int>``; NULL and empty texts have none.

    No word of ``pattern`` may go on after a space, unless that lies within a longer run of white space.  So a text is cut at
    its spaces first, and only stretches not seen before are matched against the pattern.
    """
    pairs, name = joining_pairs(ranks), _name(ranks, pattern)

    def learn(words: set[str], known: dict[str, bytes]) -> None:
        groups: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words:
            encoded = word.encode("utf-8")
            if encoded in ranks:
                known[word] = ranks[encoded].to_bytes(4, "little")
            elif len(encoded) > SHORT_BYTES:
                known[word] = np.array(merge_bytes(encoded, ranks), dtype=np.int32).tobytes()
            else:
                names, group = groups.setdefault((len(encoded) - 1).bit_length(), ([], []))
                names.append(word)
                group.append(encoded)
        for names, group in groups.values():
            for k in range(0, len(group), MERGED_TOGETHER):
                known.update(zip(names[k : k + MERGED_TOGETHER], merge_together(group[k : k + MERGED_TOGETHER], pairs), strict=False))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        split, sizes, ids = regex.compile(pattern).findall, [0], [pa.array([], pa.int32())]
        known, after, first = _memory(name)

        def forget(added: set[str], memory: dict[str, bytes]) -> None:
            for long in added:
                if len(long) > SHORT_BYTES:
                    del memory[long]

        def learn_stretches(stretches: set[str], memory: dict[str, bytes], before: str) -> None:
            cut = {x: split(before + x) for x in stretches}
            new = set().union(*cut.values()).difference(known)
            learn(new, known)
            memory.update((x, b"".join(map(known.__getitem__, words))) for x, words in cut.items())
            forget(new, known)
            # A word that is a whole stretch is found as such from now on.
            for words in cut.values():
                if len(words) == 1 and words[0] in new:
                    known.pop(words[0], None)

        for piece in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            for memory in (known, after, first):
                if len(memory) > REMEMBERED_WORDS:
                    memory.clear()
            # A text with such a space is one stretch.
            parts = [[x] if _INNER_SPACE.search(x) else x.split(" ") for x in (x or "" for x in piece.column("text").to_pylist())]
            begins = [x.pop(0) for x in parts]
            new, new_first = set().union(*parts).difference(after), set(begins).difference(first)
            learn_stretches(new, after, " ")
            learn_stretches(new_first, first, "")
            packed = [first[x] + b"".join(map(after.__getitem__, y)) for x, y in zip(begins, parts, strict=True)]
            forget(new, after)
            forget(new_first, first)
            sizes += [len(x) // 4 for x in packed]
            ids.append(pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.concat_arrays(ids))

    return encode


def decoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a column of token ids to the bytes they stand for; NULL gives no bytes."""
    tokens = np.full(max(ranks.values(), default=0) + 1, None, dtype=object)
    tokens[list(ranks.values())] = list(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        numbers = ids.flatten().to_numpy(zero_copy_only=False)
        return pa.array([b"".join(tokens[numbers[a:b]].tolist()) for a, b in zip([0, *ends], ends, strict=False)], pa.binary())

    return decode


def tokenize(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and decode its ids again.

    ``ranks_path`` names a ``.tiktoken`` vocabulary, by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names; it is read by the driver.

    Reads ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, ``token_ids`` and
    ``decoded``, the bytes that the ids stand for, which are those of the text.  A NULL text
    counts as empty: no ids and no bytes.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = documents.select("doc_id", encoder(ranks)(F.col("text")).alias("token_ids"))
    return encoded.select("doc_id", "token_ids", decoder(ranks)(F.col("token_ids")).alias("decoded"))


def token_digests(tokenized: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``n_tokens``, SHA-256 digests of the ids as text and of the decoded bytes, and ``more`` columns."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )
