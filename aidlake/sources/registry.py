"""Registry snapshot metadata: when the processed data dump was updated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPDATED_AT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def run_metadata(registry_snapshots: DataFrame, run_time: str | None = None) -> DataFrame:
    """One row: the latest snapshot's ``updated_at`` and the run time.

    ``updated_at`` is read as ``yyyy-MM-ddTHH:mm:ssZ`` into a wall-clock time,
    null when absent or unparseable (no fallback to older snapshots).
    ``run_time`` is supplied by the caller; the session clock is used otherwise.
    """
    latest = registry_snapshots.agg(F.max_by("metadata_json", "snapshot_date").alias("j"))
    text = F.get_json_object("j", "$.updated_at")
    parsed = F.when(text.rlike(UPDATED_AT_RE),
                    F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8)).try_cast("timestamp_ntz"))
    run = F.lit(run_time).try_cast("timestamp_ntz") if run_time else F.localtimestamp()
    return latest.select(parsed.alias("data_dump_updated_at"), run.cast("timestamp_ntz").alias("tables_updated_at"))
