"""Secret scans with a ledger: every version of a text is scanned once per rule version.

Texts are addressed by their content. Only contents that the ledger doesn't list for the
current rules are scanned, one copy of each; the findings are then joined back to every
document, or path, that holds the content. Only Spark's own functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import BROADCAST_ROWS, no_rows, saved, small_side
from reviewlens.session import load


class Rule(NamedTuple):
    """``pattern`` finds candidates from left to right; those shorter than ``least`` characters in
    ``group`` are dropped. ``base`` rules stand in the base digest."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    base: bool = False


# A key reaches to its END line. Where that is missing, it is the lines of base64 after the header;
# line ends may be written as escapes, and the last line may be short. Possessive repeats keep the
# search linear and its stack flat.
_BREAK = r"""(?:[\s>"',|]|\\+[nrt])"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:(?:{_BREAK}*+[A-Za-z0-9+/=]{{16,}}+)++"
    rf"""(?:{_BREAK}++[A-Za-z0-9+/]++(?:={{1,2}}|(?=[\x20\t\r]*(?:[\n\\"']|\z))))?)?)"""
)

# The three base kinds, then keys and tokens with a format of their own. A run of hexadecimal
# digits is sought at its least length, which finds the same spans as dropping shorter runs.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, True),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16, True),
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("platform_token", r"\b(gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,})"),
)
RULES_VERSION = 2

LEDGER = "content string, rules int"
FINDINGS = "content string, rules int, kind string, rank int, start long, end long"


def _spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Spans of all rules in ``text``, in characters, end exclusive.

    A match's place follows from the lengths of the matches and of the text between them,
    which are summed up along the text.
    """
    found = F.array(*[F.struct(F.lit(i).alias("rank"), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias("matches")) for i, r in enumerate(rules)])
    hits = texts.select("content", "text", F.explode(F.filter(found, lambda x: F.size(x["matches"]) > 0)).alias("hit"))
    between, values = F.lit(None).cast("array<string>"), F.lit(None).cast("array<string>")
    for i, rule in enumerate(rules):
        own = F.col("hit.rank") == i
        between = F.when(own, F.split("text", rule.pattern, -1)).otherwise(between)
        values = F.when(own, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))).otherwise(values)
    lengths = F.arrays_zip(
        F.transform(between, lambda x: F.length(x).cast("long")).alias("gap"),
        F.transform("hit.matches", lambda x: F.length(x).cast("long")).alias("length"),
        F.transform(values, lambda x: F.length(x)).alias("size"),
    )
    rows = hits.select("content", F.col("hit.rank").alias("rank"), F.posexplode(lengths).alias("place", "part")).select("content", "rank", "place", "part.*")
    along = Window.partitionBy("content", "rank").orderBy("place")
    ends = rows.withColumn("end", F.sum(F.col("gap") + F.coalesce("length", F.lit(0).cast("long"))).over(along))
    least = F.get(F.array(*[F.lit(r.least) for r in rules]), F.col("rank"))
    kind = F.get(F.array(*[F.lit(r.kind) for r in rules]), F.col("rank"))
    return ends.where(F.col("length").isNotNull() & (F.col("size") >= least)).select("content", kind.alias("kind"), "rank", (F.col("end") - F.col("length")).alias("start"), "end")


def scan_new_contents(
    documents: DataFrame, ledger: DataFrame | None = None, findings: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scans what the ledger lacks; returns ``(paths, ledger, findings)``.

    ``documents`` has ``doc_id`` and ``text``; null texts count as empty. ``paths`` gives each
    row's id and content address, ``ledger`` the contents scanned by rule version, ``findings``
    their spans. Pass the last two in again with the next batch: contents listed there for
    ``version`` are not scanned again. A new version scans all contents anew. Rows with equal
    texts, equal ids or without id are scanned once per content. Empty tables give empty ones.
    """
    spark = documents.sparkSession
    ledger = ledger if ledger is not None else no_rows(spark, LEDGER)
    findings = findings if findings is not None else no_rows(spark, FINDINGS)
    paths, scanned, new = _scan_unlisted(documents, ledger, rules, version)
    return paths, ledger.unionByName(scanned), findings.unionByName(new)


def _scan_unlisted(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...], version: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The paths of ``documents``, and the ledger rows and findings that are new."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paths = saved(texts.select("doc_id", F.sha2("text", 256).alias("content")), "paths")
    listed = ledger.where(F.col("rules") == version).select("content")
    unseen = saved(paths.groupBy("content").agg(F.min("doc_id").alias("_first")).join(listed, "content", "left_anti"), "unseen")
    # One document stands for each content; the address is checked again where ids repeat.
    chosen = texts.join(small_side(unseen.withColumnRenamed("content", "_content")), F.col("doc_id").eqNullSafe(F.col("_first")))
    chosen = chosen.where(F.sha2("text", 256) == F.col("_content")).select(F.col("_content").alias("content"), "text")
    new = _spans(chosen, rules).distinct().select("content", F.lit(version).alias("rules"), "kind", "rank", "start", "end")
    return paths, unseen.select("content", F.lit(version).alias("rules")), saved(new, "findings")


def scan_with_stored_ledger(documents: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> DataFrame:
    """Scans the texts that no earlier run on ``folder`` has scanned with these rules, and adds them
    to the ledger stored there.

    Returns one row per secret and document: ``doc_id``, ``content``, ``kind``, ``start``, ``end``,
    for all ``documents``, however long ago their content was scanned. Findings are written before
    the contents they belong to: a run that stops between the two is repeated by the next one, and
    its findings count once. One run at a time may write to a folder.
    """
    spark = documents.sparkSession
    ledger_path, findings_path = f"{folder}/ledger", f"{folder}/findings"
    for path, schema in ((ledger_path, LEDGER), (findings_path, FINDINGS)):
        no_rows(spark, schema).write.mode("ignore").parquet(path)
    paths, scanned, new = _scan_unlisted(documents, spark.read.schema(LEDGER).parquet(ledger_path), rules, version)
    new.write.mode("append").parquet(findings_path)
    scanned.write.mode("append").parquet(ledger_path)
    known = spark.read.schema(FINDINGS).parquet(findings_path).where(F.col("rules") == version)
    wanted = small_side(saved(paths.select("content").distinct(), "contents"))
    found = saved(known.join(wanted, "content", "left_semi").select("content", "kind", "start", "end").distinct(), "found")
    return paths.join(small_side(found), "content").select("doc_id", "content", "kind", "start", "end")


def _joined(spans: str) -> str:
    return f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"


def _few(spans: DataFrame, findings: DataFrame) -> DataFrame:
    """``spans``, lists made of ``findings``, for broadcast if there are few findings: a content
    that many documents hold then needs no task of its own."""
    return F.broadcast(saved(spans, "spans")) if findings.count() <= BROADCAST_ROWS else spans


def secrets_by_document(documents: DataFrame, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> DataFrame:
    """Per document: ``found``, its spans as an array of (start, rank, kind, end) in text order,
    null where there is none."""
    paths, _, findings = scan_new_contents(documents, rules=rules, version=version)
    spans = findings.where(F.col("rules") == version).groupBy("content").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("found"))
    return paths.join(_few(spans, findings), "content", "left").select("doc_id", "found")


def mask_secrets(documents: DataFrame, mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> DataFrame:
    """``documents`` with ``mask`` in place of every secret; other texts and columns stay as they
    are, except that ``n_chars``, where present, follows the new text."""
    _, _, findings = scan_new_contents(documents, rules=rules, version=version)
    spans = findings.groupBy(F.col("content").alias("_content")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    joined = documents.join(_few(spans, findings), F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("_content"), "left")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done, span):
        between = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        text = F.when(span["start"] >= done["at"], F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("out"))

    rest = F.aggregate("_spans", start, step, lambda done: F.concat(done["out"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    masked = joined.withColumn("text", F.when(F.col("_spans").isNotNull(), rest).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return masked.select(*documents.columns)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where secrets stand in its text, and how many of each base kind."""
    found = secrets_by_document(load(spark, tables_dir, "documents")).withColumn("found", F.coalesce("found", F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")))
    base = [rule.kind for rule in RULES if rule.base]
    counts = [F.expr(f"size(filter(found, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in base]
    listed = ", ".join(f"'{k}'" for k in base)
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(_joined(f"filter(found, x -> x.kind IN ({listed}))")), 256).alias("base_sha256"),
        F.expr(_joined("found")).alias("spans"),
    )
