"""Quality rules whose cutoffs are chosen on labelled documents with a bound on good documents lost.

Each rule drops documents in which some share is too high, of symbols for instance.  How high is decided per
language.  Candidates for a cutoff are fixed beforehand, from lenient to strict.  For each, the labelled good
documents that it would drop are counted, and an exact binomial test tells whether the true share may exceed the limit.  The
tests of a rule go from lenient to strict and end with the first that fails, which needs no correction; across rules and
languages the error level is divided by their number.  So with the stated confidence no rule drops more good documents
than allowed in any language.  Among the cutoffs that pass, the one that best parts bad from good documents is used; a
language with too few labels gets none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.intermediate import Intermediates
from cohortlens.llm.text import BYTE_CODES, mixed, pieces, run_hashes, runs, shingle_hashes, utf8, white_space

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 5
#: What each rule divides by what, and its candidate cutoffs from lenient to strict.
RULES = {
    "symbols": ("n_symbols", "n_words", (2.0, 1.5, 1.0, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05)),
    "repeated_lines": ("n_dup_lines", "n_lines", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    "repeated_words": ("n_repeat_words", "n_words", (0.18, 0.15, 0.12, 0.1, 0.08, 0.06, 0.04)),
    "common_words": ("n_known_words", "n_words", (0.95, 0.9, 0.85, 0.8, 0.7, 0.6, 0.5)),
    "punctuation": ("n_punctuation", "word_chars", (0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1)),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_known_words", "n_punctuation")


def _bytes(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


def _per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many values of ``mask`` are true in each row."""
    count = np.zeros(len(offsets) - 1, dtype=np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        count[filled] = np.add.reduceat(mask, offsets[filled], dtype=np.int64)
    return count


def _repeated(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their row, and which are not the first of their kind there."""
    row = np.repeat(np.arange(1, len(offsets), dtype=np.uint64), np.diff(offsets))
    own = mixed(hashes ^ mixed(row))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    several, later = np.zeros(len(own), dtype=bool), np.zeros(len(own), dtype=bool)
    several[order[1:][same]] = several[order[:-1][same]] = later[order[1:][same]] = True
    return several, later


def text_counts(text: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text; a NULL text counts as empty."""
    data, offsets = utf8(text)
    space = white_space()
    begins, ends = runs(data, offsets, space)
    words, at = run_hashes(data, begins, ends, BYTE_CODES), np.searchsorted(begins, offsets)
    inside = ~space[data]
    # Bytes 0x80 to 0xBF continue a character.
    characters = inside & ((data & 0xC0) != 0x80)

    line_begins, line_ends = runs(data, offsets, _bytes(b"\n"))
    worded = np.searchsorted(begins, line_begins) < np.searchsorted(begins, line_ends)
    line_begins, line_ends = line_begins[worded], line_ends[worded]
    lines_at = np.searchsorted(line_begins, offsets)

    windows, windows_at = shingle_hashes(words, at, WINDOW, whole_if_short=False)
    several, _ = _repeated(windows, windows_at)
    starts = np.flatnonzero(several)
    starts += (at[:-1] - windows_at[:-1])[np.searchsorted(windows_at, starts, side="right") - 1]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return {
        "n_words": np.diff(at),
        "word_chars": _per_row(characters, offsets),
        "n_symbols": _per_row(_bytes(b"#*$%&|<>")[data], offsets),
        "n_dup_lines": _per_row(_repeated(run_hashes(data, line_begins, line_ends, BYTE_CODES), lines_at)[1], lines_at),
        "n_repeat_words": _per_row(np.cumsum(covered[:-1]) > 0, at),
        "n_lines": np.diff(lines_at),
        "n_known_words": _per_row(_repeated(words, at)[1], at),
        "n_punctuation": _per_row(_bytes(b"!\"'()+,-./:;=?@[]^_`{}~\\#*$%&|<>")[data], offsets),
    }


def _binomial_tail(successes: Column, trials: Column, share: float) -> Column:
    """The chance of so few successes or fewer, by the regularized beta function of Commons Math, which ships with Spark."""
    chance = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        F.lit(1.0 - share), (trials - successes).cast("double"), (successes + 1).cast("double"),
    )
    return F.when(successes < trials, chance.cast("double")).otherwise(1.0)


def certified_cutoffs(counted: DataFrame, limit: float, error: float) -> DataFrame:
    """Per ``stratum`` and ``rule`` the cutoff that best parts bad from good documents among those that keep to the limit.

    ``counted`` has, per document, the column ``good`` (1 or 0) and ``values``, one number per rule of ``RULES``.  Together the rules may drop the share ``limit`` of the
    good documents of a stratum, each an equal part; ``error`` is the chance that any cutoff breaks that.  Pairs without a cutoff that passes are left out.
    """
    def level(k: int, cutoffs: tuple[float, ...]) -> Column:
        """The number of cutoffs, from the lenient end, that let the document pass."""
        return sum(((F.col("values")[k] <= c).cast("int") for c in cutoffs), F.lit(0))

    levels = F.array(*(F.struct(F.lit(rule).alias("rule"), level(k, cutoffs).alias("level")) for k, (rule, (_, _, cutoffs)) in enumerate(RULES.items())))
    found = counted.select("stratum", "good", F.inline(levels))
    found = found.groupBy("stratum", "rule", "level").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    # At most one row per cutoff and one for documents that none drops.
    pair = Window.partitionBy("stratum", "rule")
    lenient = pair.orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    # A level that no document has would drop as many as the one before it, so only those that occur matter.
    sums = found.select("stratum", "rule", "level", *(F.sum(c).over(w).alias(f"{c}_{n}") for c in ("good", "bad") for n, w in (("dropped", lenient), ("all", pair))))
    pairs = found.select("stratum").distinct().agg(F.count(F.lit(1)) * len(RULES)).scalar()
    passes = _binomial_tail(F.col("good_dropped"), F.col("good_all"), limit / len(RULES)) <= F.lit(error) / pairs
    gain = F.try_divide(F.col("bad_dropped"), F.col("bad_all")) - F.try_divide(F.col("good_dropped"), F.col("good_all"))
    cutoffs = F.create_map(*(x for rule, (_, _, c) in RULES.items() for x in (F.lit(rule), F.array(*map(F.lit, c)))))
    chosen = sums.withColumn("cutoff", F.get(cutoffs[F.col("rule")], F.col("level"))).where(F.col("cutoff").isNotNull() & passes & (gain > 0))
    return chosen.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))


def filter_by_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.05, error: float = 0.05) -> DataFrame:
    """What every document's text is made of, and whether it is good enough to keep.

    Reads ``doc_id``, ``text`` and ``stratum`` of the documents and ``doc_id`` and ``quality`` (1 for good) of the labels.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words in runs of five that occur twice), ``base_failed`` (fewer than ten words, or over a fifth of them repeated), ``kept`` and ``dropped_by``, the rules that
    drop it.

    Words are runs of characters other than white space.  A NULL text has none and fails.  NULL is a stratum of its
    own.  Repeated documents count as often as they came; of repeated labels the worst holds, and NULL labels are left out.  Without labels only the base
    rules apply.  Words, lines and windows are told apart by 64-bit hashes.
    """
    store = Intermediates(documents.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            columns = [pa.array(x, pa.int64()) for x in text_counts(piece.column("text")).values()]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("stratum"), *columns], names=["doc_id", "stratum", *COUNTS])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"), "text")
    counted = texts.mapInArrow(count, f"doc_id {id_type}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))
    counted = counted.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    values = F.array(*(F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0)) for part, whole, _ in RULES.values()))
    counted = store.save(counted.withColumn("values", values))

    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("long").alias("good"))
    cutoffs = certified_cutoffs(counted.where("NOT base_failed").join(known, "doc_id"), limit, error)
    of_stratum = store.save(cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    broken = F.array(*(F.when(F.col("values")[k] > F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for k, rule in enumerate(RULES)))
    judged = counted.join(of_stratum, "stratum", "left").withColumn("dropped_by", F.filter(broken, lambda rule: rule.isNotNull()))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.size("dropped_by") == 0)).alias("kept"), "dropped_by")
