"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import pieces, utf8

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
#: More labels than this cannot be languages; the bound keeps the model small enough to send to every task.
MAX_LANGUAGES = 1_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[k, b]`` is the log-probability of n-gram bucket ``b`` in language ``k``; ``priors`` of the language."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), dtype=np.uint32, count=0x110000)


def _grams(text: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray, np.ndarray]:
    """Per order the bucket of the n-gram at each character, the rows' offsets, and whether rows have letters.

    Letters count in lower case, everything else as a gap.  N-grams of gaps only, or
    that reach over the end of a row, are in the unused bucket ``BUCKETS``.
    """
    data, offsets = utf8(text)
    first_bytes = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first_bytes[1:])
    ends = first_bytes[offsets]
    letters = _letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)]
    counts = np.zeros(len(letters) + 1, dtype=np.int64)
    np.cumsum(letters > 0, out=counts[1:])

    def orders() -> Iterator[np.ndarray]:
        hashed, some = np.zeros(len(letters), dtype=np.uint32), np.zeros(len(letters), dtype=bool)
        for order in range(1, max(ORDERS) + 1):
            reach = len(letters) - order + 1
            if reach <= 0:
                return
            hashed[:reach] = (hashed[:reach] + letters[order - 1 :]) * np.uint32(0x9E3779B1)
            some[:reach] |= letters[order - 1 :] > 0
            if order in ORDERS:
                bucket = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(17)).astype(np.int64)
                bucket[~some] = BUCKETS
                for back in range(1, order):
                    bucket[np.maximum(ends[1:] - back, ends[:-1])[np.diff(ends) > 0]] = BUCKETS
                yield bucket

    return orders(), ends, np.diff(counts[ends]) > 0


def train_languages(documents: DataFrame) -> LanguageModel:
    """Fit the model on all rows of ``documents`` (``text``, ``lang``) that have both.

    N-gram counts are summed per language by Spark; only the counts of the hashed
    buckets reach the driver, whatever the number of documents.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece in pieces(batches):
            languages = piece.column("lang").to_pylist()
            names = {name: k for k, name in enumerate(dict.fromkeys(languages))}
            of_row = np.array([names[x] for x in languages])
            orders, ends, _ = _grams(piece.column("text"))
            of_character = np.repeat(of_row * (BUCKETS + 1), np.diff(ends))
            found = np.zeros(len(names) * (BUCKETS + 1), dtype=np.int64)
            for bucket in orders:
                found += np.bincount(of_character + bucket, minlength=len(found))
            found = found.reshape(len(names), BUCKETS + 1)
            found[:, BUCKETS] = np.bincount(of_row, minlength=len(names))
            for name, k in names.items():
                totals[name] = totals.get(name, 0) + found[k]
        for name, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), pa.array(some), pa.array(counts[some])], names=["lang", "bucket", "n"])

    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL").select(F.lower("text").alias("text"), "lang")
    counts = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.limit(MAX_LANGUAGES * (BUCKETS + 1) + 1).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    places = {name: k for k, name in enumerate(languages)}
    table = np.zeros((len(languages), BUCKETS + 1))
    table[[places[x] for x in rows.column("lang").to_pylist()], rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    documents_of, table = table[:, BUCKETS].copy(), table[:, :BUCKETS] + 0.5
    weights = np.zeros((len(languages), BUCKETS + 1), dtype=np.float32)
    weights[:, :BUCKETS] = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, weights, np.log(np.maximum(documents_of, 1) / max(documents_of.sum(), 1)))


def language_of(text, model: LanguageModel):
    """A column with the fields ``lang`` and ``score`` for the string column ``text``.

    ``score`` is the posterior probability of the language.  A NULL text, or one
    without any letter, is ``und`` with score 0, and so is every text if the model has
    learned no language.
    """

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for piece in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            orders, ends, lettered = _grams(piece.column("text"))
            totals = np.repeat(model.priors[:, None], piece.num_rows, axis=1)
            rows = np.flatnonzero(np.diff(ends) > 0)
            for bucket in orders if len(rows) and model.languages else ():
                for k, weights in enumerate(model.weights):
                    totals[k, rows] += np.add.reduceat(weights[bucket], ends[rows], dtype=np.float64)
            known = lettered & bool(model.languages)
            if model.languages:
                best = totals.argmax(axis=0)
                share = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
                names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
                scores += np.where(known, share, 0.0).tolist()
            else:
                names += [UNKNOWN] * piece.num_rows
                scores += [0.0] * piece.num_rows
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return identify(F.lower(text))


def held_out(doc_id):
    """True for the quarter of documents that a model must not learn from; False for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of every document with a model learned from those not held out.

    Reads ``doc_id``, ``text`` and ``lang``, the last only to learn from.  Returns one row per
    input row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` as in ``language_of``.
    """
    documents = documents.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = train_languages(documents.where("NOT held_out"))
    found = documents.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose text is in some language that the labelled ones teach; the rest has no letters."""
    model = train_languages(documents.where(~held_out(F.col("doc_id"))))
    return documents.where(language_of(F.col("text"), model)["lang"] != UNKNOWN)
