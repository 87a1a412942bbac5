"""Secret scan over an incremental ledger of content-addressed texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name, pattern and least length of the whole match or of its last group; in order of report.
ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
RULES = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# To be raised whenever RULES changes: texts scanned under another version are scanned again.
RULE_VERSION = 1


def _spans(order: int, pattern: str, group: int, least: int) -> Column:
    """Matches of one rule in ``text`` as ``(start, kind, end)``, in code points.

    Matches and the text between them alternate, so a match starts after all
    earlier pieces of both kinds.
    """
    hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = hits if group == 0 else F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))
    empty = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,stop:int>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        stop = start + F.coalesce(F.char_length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), stop.alias("stop"))
        good = F.coalesce(F.char_length(piece["value"]) >= least, F.lit(False))
        return F.struct(
            stop.alias("at"), F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, empty, step, lambda state: state["found"])
    return F.when(F.col("text").rlike(pattern), found).otherwise(empty["found"])


def scan_texts(texts: DataFrame) -> DataFrame:
    """``blob, rule_version, spans`` of ``texts(blob, text)``; spans are sorted by start, then rule."""
    spans = F.array_sort(F.concat(*[_spans(i, *rule[1:]) for i, rule in enumerate(RULES)]))
    return texts.select("blob", F.lit(RULE_VERSION).alias("rule_version"), spans.alias("spans"))


def update_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """Scan the texts of ``docs`` that the ledger lacks, add them to it, and return the ledger.

    ``ledger`` is the folder of a table ``blob, rule_version, spans``; it may
    not exist yet. A blob is the SHA-256 of a text. Copies are reduced to one
    before they are shuffled, and each text is scanned once per rule version.
    """
    spark = docs.sparkSession
    blobs = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        known = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION).select("blob")
        blobs = blobs.join(known, "blob", "left_anti")
    scan_texts(blobs.groupBy("blob").agg(F.first("text").alias("text"))).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text)``, by way of the ledger in folder ``ledger``.

    Returns ``doc_id, n_assign, n_access, n_hex``, ``spans`` (all spans as
    ``kind:start:end``, end exclusive, in code points, comma-joined) and
    ``base_sha256``, the SHA-256 of that string. Matches do not overlap within
    a rule but may across rules. A null text counts as empty; repeated rows
    each get a row; other columns are ignored.
    """
    found = update_ledger(docs, ledger).where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
    paths = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    names = F.array(*[F.lit(rule[0]) for rule in RULES])
    spans = F.coalesce(F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ","), F.lit(""))
    kinds = F.coalesce("spans.kind", F.array().cast("array<int>"))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{rule[0]}")
              for i, rule in enumerate(RULES)]
    # Two scans at once may both have added a text.
    return paths.join(found.select("blob", "spans").dropDuplicates(["blob"]), "blob", "left").select(
        "doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
