"""Secrets in texts, by an incremental ledger of scanned blobs.

Every version of every text is addressed by the digest of its content. The ledger
holds, for each blob, the rule versions it was scanned with and what they found. A
run scans only the blobs and rule versions that the ledger lacks, one copy of each
blob, appends to the ledger, and joins the findings back to every path with that
content. A new rule or a new version of one rescans that rule alone.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, stage


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``least`` characters are dropped.

    ``hints`` are lower-case strings of which any match must hold one.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hints: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
RULES = (
    Rule("assign", 1, ASSIGN, 2, 12, ("passw", "secret", "token", "api")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 27, ("private key",)),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 20, ("eyj",)),
)
FOUND = "array<struct<rule: string, start: long, stop: long>>"
LEDGER = f"blob string, rules array<string>, found {FOUND}"
MARK = "[secret]"


def matches(text: str, rules: Sequence[Rule]) -> list[tuple[str, int, int]]:
    """(rule name, start, end) of each rule's leftmost matches that do not overlap; in characters, end excluded."""
    low = text.lower()
    return [(rule.name, m.start(), m.end()) for rule in rules
            if not rule.hints or any(h in low for h in rule.hints)
            for m in re.finditer(rule.pattern, text, re.ASCII) if len(m[rule.group]) >= rule.least]


def _scan(rules: Sequence[Rule]):
    by_name = {r.name: r for r in rules}

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = []
            for text, missing in zip(batch["text"], batch["missing"], strict=True):
                found.append([{"rule": n, "start": s, "stop": e}
                              for n, s, e in matches(text.as_py() or "", [by_name[r] for r in missing.as_py()])])
            kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.record_batch([batch["blob"], batch["missing"], pa.array(found, kind)], names=["blob", "rules", "found"])

    return run


def blob_id(text: Column) -> Column:
    """Content address of a text; null is addressed as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_history(versions: DataFrame, ledger: str, path_col: str = "path", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """(path, blob, found) for each row of ``versions``; ``found`` lists rule, start and stop of every match.

    ``ledger`` is a folder that all executors reach; it is made on the first run
    and only ever appended to. Null and empty texts have no findings. Rows with the
    same path are versions of it, and repeated rows are listed again. Other columns
    are not read.
    """
    spark = versions.sparkSession
    names = F.array(*[F.lit(r.name) for r in rules])
    rows = versions.select(F.col(path_col).alias("path"), blob_id(F.col(text_col)).alias("blob"), F.col(text_col).alias("text"))
    empty = spark.createDataFrame([], LEDGER)
    known = empty if not _exists(spark, ledger) else spark.read.schema(LEDGER).parquet(ledger)
    scanned = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    path_key = F.coalesce(F.col("path").cast("string"), F.lit("")).alias("key")
    unseen = stage(rows.groupBy("blob").agg(F.min(path_key).alias("key")).join(scanned, "blob", "left").select(
        "blob", "key", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("missing"))
        .filter(F.size("missing") > 0), "unseen")
    # Equal rows of one path are the same blob, which is scanned once; the join has them in one place already.
    texts = rows.select("blob", path_key, "text").join(unseen, ["blob", "key"]).dropDuplicates(["blob", "key"])
    texts.mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)
    current = spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("found").alias("x")) \
        .filter(F.array_contains(names, F.col("x.rule"))).groupBy("blob").agg(F.collect_set("x").alias("found"))
    return rows.select("path", "blob").join(current, "blob", "left") \
        .select(F.col("path").alias(path_col), "blob", F.coalesce("found", F.array().cast(FOUND)).alias("found"))


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def new_ledger(spark: SparkSession) -> str:
    """A fresh ledger folder in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"


def listed(found: Column, kinds: Sequence[str]) -> Column:
    """The findings of these kinds as kind:start:end, by start and then kind as listed, joined by commas."""
    order = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    kind = lambda x: F.substring_index(x["rule"], "@", 1)
    mine = F.transform(F.filter(found, lambda x: kind(x).isin(*kinds)), lambda x: F.struct(
        x["start"].alias("start"), F.element_at(order, kind(x)).alias("order"), x["stop"].alias("stop"), kind(x).alias("kind")))
    return F.array_join(F.transform(F.array_sort(mine), lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def redacted(text: Column, found: Column, mark: str = MARK) -> Column:
    """The text with every found span replaced by ``mark``; spans that overlap become one mark."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, x: Column) -> Column:
        inside = x["start"] < state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (x["start"] - state["at"]).cast("int"))
        return F.struct(F.when(inside, state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mark))).alias("out"),
                        F.greatest(state["at"], x["stop"]).alias("at"))

    spans = F.array_sort(F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"))))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), 2147483647)))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the secrets in it, counted and listed by kind."""
    base_kinds = ("assign", "access", "hex")
    out = scan_history(spark.read.parquet(f"{base}/documents.parquet"), new_ledger(spark), "doc_id")
    count = lambda k: F.size(F.filter("found", lambda x: F.substring_index(x["rule"], "@", 1) == k)).cast("long").alias(f"n_{k}")
    return out.select("doc_id", *[count(k) for k in base_kinds], F.sha2(listed(F.col("found"), base_kinds), 256).alias("base_sha256"),
                      listed(F.col("found"), [r.kind for r in RULES]).alias("spans"))
