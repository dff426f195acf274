"""Toxicity by a chain of linear classifiers over the categories of a label table.

The categories are predicted one after the other.  Each classifier sees the words of a text and the
probabilities that the earlier ones gave it.  For training those come from models that were fitted without
the row in question, so that later models learn from predictions as good as the ones they will get.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import BYTE_CODES, distinct, non_alphanumeric, pieces, utf8, word_hashes

#: At most so many labelled documents are learned from, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
FOLDS = 3
#: Words per classifier, those that tell its category best.
WORDS = 300
#: Strength of the pull of all weights towards zero.
RIDGE = 1.0


@dataclass(frozen=True)
class Link:
    """One classifier: sorted word hashes, their weights, those of earlier probabilities, and the constant.

    From ``threshold`` on a probability counts as a yes.
    """

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float
    threshold: float = 0.5


def _words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return distinct(*word_hashes(*utf8(text), non_alphanumeric(), BYTE_CODES))


def _present(link: Link, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places in ``link.words`` of the words that both have."""
    place = np.minimum(np.searchsorted(link.words, words), max(len(link.words) - 1, 0))
    known = np.flatnonzero(link.words[place] == words) if len(link.words) else np.zeros(0, dtype=np.int64)
    return np.searchsorted(offsets, known, "right") - 1, place[known]


def _predicted(link: Link, words: np.ndarray, offsets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    rows, places = _present(link, words, offsets)
    total = link.constant + earlier @ link.earlier + np.bincount(rows, link.weights[places], minlength=len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _fitted(words: np.ndarray, offsets: np.ndarray, earlier: np.ndarray, labels: np.ndarray) -> Link:
    """A logistic regression on the words most associated with the label, by Newton's method."""
    rows = np.repeat(np.arange(len(labels)), np.diff(offsets))
    names, place = np.unique(words, return_inverse=True)
    with_label = np.bincount(place, labels[rows], minlength=len(names))
    without = np.bincount(place, minlength=len(names)) - with_label
    n_with, n_without = labels.sum(), len(labels) - labels.sum()
    share = (with_label + without) / len(labels)
    # The score of a two-proportion test, damped for rare words.
    score = np.abs(with_label / max(n_with, 1) - without / max(n_without, 1)) / np.sqrt(share * (1 - share) + 5 / len(labels))
    chosen = np.sort(np.argsort(-score, kind="stable")[:WORDS])
    link = Link(names[chosen], np.zeros(len(chosen)), np.zeros(earlier.shape[1]), 0.0)
    inputs = np.zeros((len(labels), len(chosen) + earlier.shape[1] + 1))
    inputs[_present(link, words, offsets)] = 1
    inputs[:, len(chosen) : -1] = earlier
    inputs[:, -1] = 1
    pull = np.full(inputs.shape[1], RIDGE)
    pull[-1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        gradient = inputs.T @ (labels - p) - pull * weights
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(pull), gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return Link(link.words, weights[: len(chosen)], weights[len(chosen) : -1], float(weights[-1]))


def best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The limit with the highest F0.5 score, halfway between the two probabilities it parts; 0.5 if nothing has the label.

    F0.5 counts precision for more than recall, so that clean texts are left alone.
    A rare category gets low probabilities, as most of its words are seen too seldom to be sure of.
    """
    if not labels.any():
        return 0.5
    limits, place = np.unique(probabilities, return_inverse=True)
    chosen = np.cumsum(np.bincount(place)[::-1])[::-1]
    right = np.cumsum(np.bincount(place, labels)[::-1])[::-1]
    best = int(np.argmax(right / (chosen + 0.25 * labels.sum())))
    return float((limits[best] + (limits[best - 1] if best else 0)) / 2)


def train_chain(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> list[Link]:
    """Fit the chain on at most ``TRAINING_ROWS`` documents with a known 0 or 1 in every category.

    ``labels`` has ``doc_id`` and the categories.  Without labelled documents the chain is empty.
    """
    known = labels.select("doc_id", *(F.col(c).cast("double").alias(f"y{k}") for k, c in enumerate(categories))).dropna().dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = documents.select("doc_id", F.lower("text").alias("text")).where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").drop("doc_id")
    names = [f"y{k}" for k in range(len(categories))]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words, offsets = _words(piece.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([lists, *(piece.column(n) for n in names)], names=["words", *names])

    rows = texts.mapInArrow(read, "words array<long>, " + ", ".join(f"{n} double" for n in names)).limit(2 * TRAINING_ROWS).toArrow()
    if not rows.num_rows:
        return []
    lists = pa.concat_arrays(rows.column("words").chunks)
    words, sizes = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    # Copies of a text fall into one fold.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words)])
    fold = (sums[offsets[1:]] - sums[offsets[:-1]]) % np.uint64(FOLDS)
    earlier, chain = np.zeros((len(sizes), 0)), []
    for name in names:
        labels_of = rows.column(name).to_numpy()
        held = np.zeros(len(sizes))
        for k in range(FOLDS):
            inside = fold != k
            if inside.any() and not inside.all():
                part = np.concatenate([[0], np.cumsum(sizes[inside])])
                link = _fitted(words[np.repeat(inside, sizes)], part, earlier[inside], labels_of[inside])
                held[~inside] = _predicted(link, words, offsets, earlier)[~inside]
        threshold = best_threshold(held, labels_of) if held.any() else 0.5
        chain.append(replace(_fitted(words, offsets, earlier, labels_of), threshold=threshold))
        earlier = np.column_stack([earlier, held])
    return chain


def category_probabilities(text: Column, chain: list[Link], categories: tuple[str, ...]) -> Column:
    """A column with the probability of each category; 0 for a NULL text or without a trained chain."""

    @F.arrow_udf(", ".join(f"`{c}` double" for c in categories))
    def predict(texts: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(categories)))]
        for piece in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            words, offsets = _words(piece.column("text"))
            earlier = np.zeros((piece.num_rows, 0))
            for link in chain:
                earlier = np.column_stack([earlier, _predicted(link, words, offsets, earlier)])
            earlier = earlier if chain else np.zeros((piece.num_rows, len(categories)))
            earlier[np.asarray(piece.column("text").is_null())] = 0
            found.append(earlier)
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found).T.copy()], names=list(categories))

    return predict(F.lower(text))


def toxicity(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic")) -> DataFrame:
    """The probability of every category for every document.

    Reads ``doc_id`` and ``text``, and of ``labels`` the ``doc_id`` and the categories.  Returns one row per input row:
    ``doc_id``, one column per category, in the order in which they are predicted, and ``flagged``, whether the last of
    them reaches the threshold that did best on rows its model had not seen.  A NULL text has probability 0 and is not flagged.
    """
    chain = train_chain(documents, labels, categories)
    found = documents.select("doc_id", category_probabilities(F.col("text"), chain, categories).alias("found"))
    flagged = F.col(f"found.{categories[-1]}") >= chain[-1].threshold if chain else F.lit(False)
    return found.select("doc_id", "found.*", (flagged & (F.col(f"found.{categories[-1]}") > 0)).alias("flagged"))
