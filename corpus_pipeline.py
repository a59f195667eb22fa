"""A training corpus from raw documents: toxic documents out, one of each group of near duplicates, no benchmark
passages, secrets masked, and sources mixed to their weights.

Each stage reads what the one before it kept. All but the last return the columns
of ``documents``; the last adds how often to take each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.llm import decontamination, mixing, secrets, simhash, toxicity
from aidlake.session import stage


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as one struct, beside its id and text hash, so that no column name can clash."""
    return docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"),
                       F.xxhash64("text").alias("th"))


def _keys(found: DataFrame) -> DataFrame:
    return found.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "th").distinct()


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold, learned from the labels of those that have one."""
    model = toxicity.fit(toxicity.label_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return toxicity.score(docs, model).filter(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates; of equal rows, one."""
    kept = simhash.near_duplicates(docs).filter("kept")
    return _keyed(docs).join(_keys(kept), ["key", "th"]).dropDuplicates(["key", "th"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whole or slightly changed."""
    leaks = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _keyed(docs).join(_keys(leaks), ["key", "th"], "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each secret in them replaced by a mark; ``n_chars`` follows the new text."""
    found = secrets.scan_history(docs, secrets.new_ledger(spark), "doc_id").filter(F.size("found") > 0)
    found = found.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "blob", "found") \
        .dropDuplicates(["key", "blob"])
    rows = _keyed(docs).withColumn("blob", secrets.blob_id(F.col("row.text")))
    masked = rows.join(stage(found, "secrets"), ["key", "blob"], "left").withColumn(
        "text", F.when(F.col("found").isNotNull(), secrets.redacted(F.col("row.text"), F.col("found")))
        .otherwise(F.col("row.text")))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("found").isNotNull(), F.length("text")).otherwise(F.col("row.n_chars"))}
    return masked.select(*[new.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their copies, their size and the words taken, and their source's target."""
    new = ["size", "source_size", "target", "copies", "taken"]
    mixed = mixing.mix(docs).filter("copies > 0").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "th",
        F.struct("source", *new).alias("mix")).distinct()
    rows = _keyed(docs).join(mixed, ["key", "th"]).filter(F.col("row.source").eqNullSafe(F.col("mix.source")))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *[f"mix.{c}" for c in new])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents under ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
