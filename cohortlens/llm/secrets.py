"""Secret scans over every version of every file, by an incremental ledger of blobs.

Each version of a text is a blob named by its SHA-256.  The ledger notes which rule, in which
version, has scanned which blob and what it found.  A scan looks only at pairs of a blob and a
rule version that the ledger lacks, so that copies, unchanged files and old versions cost
nothing; its findings are then joined back to every path that ever held the blob.

All of it is made of DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` with at least ``least`` characters, counted in
    ``group``.  Raise ``version`` with every change, so that old blobs are scanned again."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


_LINE_END = r"(?:\r?\n|(?:\\r)?\\n)"
#: A private key from its first line to its last, or as far as its base64 lines go if the last is missing.  Line ends may
#: be escaped, as in JSON, or have become spaces.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_LINE_END}[ \t]*+(?:(?:Proc-Type|DEK-Info): [^\r\n\\]*+(?:{_LINE_END}(?={_LINE_END}))?|[A-Za-z0-9+/]++={{0,2}}+[ \t]*+(?![^\r\n\\\"']))"
    r"|\x20++[A-Za-z0-9+/]{32,}+={0,2}+)*+)"
)

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("pem", _PRIVATE_KEY, 0, 1, version=2),
)
#: What stands in the place of a secret in a cleaned text.
MARK = "<removed>"

LEDGER_SCHEMA = "blob_id string, kind string, version int, spans array<struct<start:bigint,end:bigint>>"


def blob_id(text: Column) -> Column:
    """The name of a blob; a NULL text is the empty blob."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _scanned_pattern(rule: Rule) -> str:
    """The rule's pattern; for a plain run of characters only the long runs, which match alike but are few."""
    if rule.group == 0 and rule.pattern.endswith("]+"):
        head = rule.pattern[: rule.pattern.rindex("[")]
        return f"{rule.pattern[:-1]}{{{rule.least - len(head)},}}"
    return rule.pattern


def _valid(match: Column, rule: Rule) -> Column:
    return F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger entries for the blobs in the column ``text`` of ``versions``.

    Returns one row per blob and rule version that ``ledger`` lacks, also where nothing was found:
    ``blob_id``, ``kind``, ``version`` and ``spans``, in code points with the end exclusive.  Append
    them to the ledger.
    """
    blobs = versions.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    done = F.array().cast("array<string>")
    if ledger is not None:
        current = F.concat_ws("@", "kind", "version").isin([f"{r.kind}@{r.version}" for r in rules])
        known = ledger.where(current).groupBy("blob_id").agg(F.collect_set("kind").alias("done"))
        blobs = blobs.join(known, "blob_id", "left").where(F.coalesce(F.size("done") < len(rules), F.lit(True)))
        done = F.coalesce("done", done)
    blobs = blobs.withColumn("todo", F.array_except(F.array(*(F.lit(r.kind) for r in rules)), done))
    blobs = blobs.groupBy("blob_id").agg(F.first("text").alias("text"), F.first("todo").alias("todo"))

    # A text is its gaps and matches in turn, so that their lengths add up to the matches' places.
    def parts(rule: Rule) -> Column:
        pattern = F.lit(_scanned_pattern(rule))
        gaps = F.transform(F.split("text", pattern, -1), F.length)
        matches = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: F.struct(F.length(m).alias("length"), _valid(m, rule).alias("valid")))
        found = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.arrays_zip(gaps.alias("gap"), matches.alias("match")).alias("parts"))
        return F.when(F.array_contains("todo", rule.kind), found)

    scanned = blobs.select("blob_id", F.explode(F.array_compact(F.array(*map(parts, rules)))).alias("s")).select("blob_id", "s.*")
    placed = scanned.select("blob_id", "kind", "version", F.posexplode("parts").alias("k", "part"))
    before = "sum(part.gap + coalesce(part.match.length, 0)) OVER (PARTITION BY blob_id, kind, version ORDER BY k ROWS UNBOUNDED PRECEDING)"
    placed = placed.withColumn("end", F.expr(before))
    span = F.when(F.col("part.match.valid"), F.struct((F.col("end") - F.col("part.match.length")).alias("start"), "end"))
    return placed.groupBy("blob_id", "kind", "version").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def updated_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger kept as a Parquet table at ``path``, after the scan of all ``versions`` that it lacks.

    The table is made on first use and only ever appended to.  A run that dies leaves whole entries or none, so the
    next one scans the rest.  Overlapping runs may enter the same findings twice, which readers take as one.
    """
    spark = versions.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    kept = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path) if kept else None
    scan_new(versions, ledger, rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def findings_by_path(versions: DataFrame, ledger: DataFrame, path: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The current rules' findings for every row of ``versions``.

    Returns ``path`` and ``findings``, an array of (``start``, ``rule``, ``end``, ``kind``) in text order;
    ``rule`` is the rule's place in ``rules``.  It is empty where nothing was found.
    """
    place = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (r.kind, k)))
    current = ledger.where(F.concat_ws("@", "kind", "version").isin([f"{r.kind}@{r.version}" for r in rules]))
    spans = current.select("blob_id", "kind", F.explode("spans").alias("span"))
    entry = F.struct("span.start", place[F.col("kind")].alias("rule"), "span.end", "kind")
    found = spans.groupBy("blob_id").agg(F.sort_array(F.collect_set(entry)).alias("findings"))
    paths = versions.select(F.col(path), blob_id(F.col("text")).alias("blob_id"))
    none = F.array().cast("array<struct<start:bigint,rule:int,end:bigint,kind:string>>")
    return paths.join(found, "blob_id", "left").select(path, F.coalesce("findings", none).alias("findings"))


def secret_spans(documents: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document, each distinct text scanned once; with ``ledger_path`` once for all runs that share it.

    Reads ``doc_id`` and ``text``; a NULL text counts as empty.  Returns one row per input row: ``doc_id``,
    ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of the spans of these three kinds, written
    ``kind:start:end``, by start and joined by commas) and ``spans``, all spans written likewise.
    """
    found = findings_by_path(documents, updated_ledger(documents, ledger_path) if ledger_path else scan_new(documents))

    def written(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = written(F.filter("findings", lambda x: x["kind"] != "pem"))
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(base, 256).alias("base_sha256"), written(F.col("findings")).alias("spans"))


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``MARK``; ``n_chars`` follows where it exists."""
    found = scan_new(documents).where(F.size("spans") > 0).select("blob_id").distinct().withColumn("found", F.lit(True))
    name, flag = "blob_id", "found"
    while name in documents.columns or flag in documents.columns:
        name, flag = f"_{name}", f"_{flag}"
    found = found.toDF(name, flag)

    def clean(text: Column, rule: Rule) -> Column:
        pattern = F.lit(_scanned_pattern(rule))
        matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(_valid(m, rule), MARK).otherwise(m))
        turns = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
        return F.array_join(F.transform(turns, lambda x: F.concat(x["gap"], F.coalesce(x["match"], F.lit("")))), "")

    columns = documents.columns
    marked = documents.withColumn(name, blob_id(F.col("text"))).join(found, name, "left")
    # Private keys go first: other rules match parts of their lines.
    for rule in sorted(RULES, key=lambda r: r.kind != "pem"):
        marked = marked.withColumn("text", F.when(F.col(flag), clean(F.col("text"), rule)).otherwise(F.col("text")))
    if "n_chars" in columns:
        kind = documents.schema["n_chars"].dataType
        marked = marked.withColumn("n_chars", F.when(F.col(flag), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return marked.select(*columns)
