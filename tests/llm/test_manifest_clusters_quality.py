"""Merkle manifest, centroid clustering and quality rules against plain Python, on small rows made up here."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import centroids, merkle, quality_rules, text


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def _steps(levels: list[list[str]], k: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        run = nodes[k // 3 * 3 : k // 3 * 3 + 3]
        steps.append(("".join(run[: k % 3]), "".join(run[k % 3 + 1 :])))
        k //= 3
    return steps


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_trees_built_in_python(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "WIDTH", merkle.RUN**levels)
    rng = random.Random(levels)
    # One group holds most rows; others have one to four, and NULL and empty names are groups of their own.
    rows = [(k * 7 % 101, rng.choice([None, "", "é\n", "x" * 50]), "hot", k) for k in range(101)]
    rows += [(200 + k, "t", g, 1) for k, g in enumerate([None, "", "a", "a", "Z", "é", "b", "b", "b", "b", "\U0001f642"])]
    rows += [(300, "same", "twice", 1), (300, "same", "twice", 1), (300, None, "twice", 1), (None, "no id", "twice", 1)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string, tree int")
    found = merkle.dataset_manifest(data, ["doc_id", "source", "text"], key="doc_id", group="source", keep=["source", "tree"])
    found = found.withColumn("again", merkle.folded(F.col("leaf"), F.col("steps"))).withColumn("other", merkle.folded(F.sha2(F.lit("x"), 256), F.col("steps")))

    groups = collections.defaultdict(list)
    for doc_id, value, source, _ in rows:
        leaf = _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, value)))
        groups[source].append((-1 if doc_id is None else doc_id, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels([leaf for _, leaf in sorted(groups[g])]) for g in names}
    top = _levels([trees[g][-1][0] for g in names])
    expected = sorted((leaf, trees[g][-1][0], top[-1][0], _steps(trees[g], k) + _steps(top, n)) for n, g in enumerate(names) for k, leaf in enumerate(trees[g][0]))
    result = found.collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in result) == expected
    assert all(r.again == r.root != r.other for r in result)
    assert dict(collections.Counter(r.tree for r in result)) == dict(collections.Counter(r[3] for r in rows))


def test_manifest_of_no_rows_and_of_one(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert merkle.dataset_manifest(none, ["text"], "doc_id", "source").count() == 0
    one = merkle.dataset_manifest(spark.createDataFrame([(1, "a", None)], none.schema), ["text"], "doc_id", "source").first()
    assert one.leaf == one.subroot == one.root == _digest("1:a") and one.steps == []


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(300, 8)).round(3)
    values[200:240] = values[0]
    rows = [(k, row.tolist(), "x") for k, row in enumerate(values)]
    rows += [(900, None, "x"), (901, [1.0], "x"), (902, [None] * 8, "x"), (903, [math.nan] * 8, "x"), (904, [math.inf] + [0.0] * 7, "x"), (5, rows[5][1], "twice"), (None, rows[6][1], "x")]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(data, count=7, rounds=3, width=8)

    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    own = np.array([v for _, v in kept])
    order = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, hashlib.sha256(f"2:{kept[k][0]}".encode()).hexdigest()))
    to = own[order[:7]].copy()
    for _ in range(3):
        nearest = ((own[:, None] - to) ** 2).sum(axis=2).argmin(axis=1)
        for k in set(nearest.tolist()):
            to[k] = own[nearest == k].sum(axis=0) // (nearest == k).sum()
    distances = ((own[:, None] - to) ** 2).sum(axis=2)
    nearest, least = distances.argmin(axis=1), distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in to.tolist()]
    expected = [(kept[k][0], int(c), int(least[k]), int(least[nearest == c].sum()), int(least.sum()), digests[c]) for k, c in enumerate(nearest)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([(1, None)], schema), width=2).count() == 0
    few = centroids.cluster_vectors(spark.createDataFrame([(1, [0.5, 0.5]), (2, [-1.0, 0.0])], schema), width=2).collect()
    assert sorted(r.cluster for r in few) == [0, 1] and {r.inertia for r in few} == {0}


def _counts(value: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
    windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
    lines = [x for x in (value or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_equal_plain_ones(spark):
    rng = random.Random(11)
    pieces = ["a b c d e ", "é# ", "line\n", " \n", "\n\n", "x y ", "\U0001f642 ", "w1 w2\tw3\r\n", "<&> "]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(200)] + [None, "", "\n", " ", "word " * 5000]
    documents = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_rules.filter_by_quality(documents, labels).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in found] == [_counts(t) for t in texts]
    assert all(r.kept == (not r.base_failed) for r in found)
    assert quality_rules.filter_by_quality(documents.limit(0), labels).count() == 0


def test_cutoffs_keep_to_the_limit_on_other_documents(spark):
    rng = random.Random(12)

    def made(good: bool) -> str:
        # A few good documents have symbols as well.
        share = 0.9 if not good else 0.3 if rng.random() < 0.01 else 0.0
        return " ".join(f"w{rng.random():.9f}" + ("#" if rng.random() < share else "") for _ in range(30))

    rows = [(k, made(k % 5 > 0), "rare" if k % 100 == 7 else "xx") for k in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(3000)] + [(None, 1), (3, None), (4, 1)], "doc_id long, quality int")
    unseen = [r for r in quality_rules.filter_by_quality(documents, labels).collect() if r.doc_id >= 3000 and r.doc_id % 100 != 7]
    lost = [not r.kept for r in unseen if r.doc_id % 5]
    assert sum(lost) <= 0.05 * len(lost) and not any(r.kept for r in unseen if r.doc_id % 5 == 0)
    # Thirty labels cannot vouch for a cutoff.
    assert all(r.kept for r in quality_rules.filter_by_quality(documents.where("lang = 'rare'"), labels).collect())


def test_binomial_bound_is_exact(spark):
    cases = [(k, n) for n in (1, 5, 40) for k in (0, 1, n // 2, n) if k <= n]
    tail = quality_rules._binomial_tail(F.col("k"), F.col("n"), 0.1)
    for r in spark.createDataFrame(cases, "k long, n long").withColumn("p", tail).collect():
        assert r.p == pytest.approx(sum(math.comb(r.n, i) * 0.1**i * 0.9 ** (r.n - i) for i in range(r.k + 1)))


def test_word_hashes_do_not_depend_on_the_size_of_pieces(monkeypatch):
    column = pa.array(["one two", None, "x" * 5000 + " two", "é ü  one", "two"])
    whole = text.word_hashes(*text.utf8(column), text.white_space(), text.BYTE_CODES)
    monkeypatch.setattr(text, "PIECE_BYTES", 16)
    cut = text.word_hashes(*text.utf8(column), text.white_space(), text.BYTE_CODES)
    assert all((a == b).all() for a, b in zip(whole, cut, strict=True))
    assert whole[1].tolist() == [0, 2, 2, 4, 7, 8] and whole[0][1] == whole[0][3] == whole[0][7] and len(set(whole[0].tolist())) == 5
