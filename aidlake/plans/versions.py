"""What was published about an activity over time, and which record counts where several exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.values import collapse_narratives
from ..operators.tables import last_date
from ..session import stage
from ..sources.files import file_fetches, latest_file_versions, spread
from ..sources.records import explode_records, file_status, identifier_of, parse_files
from .queries import model

INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def to_instant(text: Column) -> Column:
    """Text to a moment in time; without an offset it is UTC. Anything but a whole date and time is null."""
    utc = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(INSTANT_RE), utc.try_cast("timestamp"))


def activity_history(spark: SparkSession, base: str) -> DataFrame:
    """Dated history of every activity: its title, status and end dates from one snapshot to another.

    The last usable fetch of a snapshot is the file's version of that day. Successive
    versions that hold an identifier with equal values make one row; an identifier that
    disappears and returns starts a new one.
    """
    m = model(spark, base)
    fetches = file_fetches(m.tables.activity_files, None)
    usable = stage(file_status(spread(fetches), F.lit(P.RECORD_ELEMENT[P.ACTIVITY])).filter("record_elements IS NOT NULL").select("_at"), "usable")
    versions = latest_file_versions(fetches.join(usable, "_at", "left_semi"), ("filetype", "file_path", "snapshot_date"))
    per_file = Window.partitionBy("file_path").orderBy("snapshot_date")
    dates = stage(versions.select("file_path", "snapshot_date"), "versions").select(
        "*", F.row_number().over(per_file).alias("nth"), F.lead("snapshot_date").over(per_file).alias("next_date"))
    # Files without records drop out as records are listed; a test for them here would parse every file twice.
    parsed = parse_files(spread(versions), P.ACTIVITY, m.standard.activity).withColumn("first_id", F.lit(0))
    rec = F.col("record")
    seen = explode_records(parsed, P.ACTIVITY, m.standard.activity, keep=("snapshot_date",)).select(
        "file_path", "snapshot_date", "position", identifier_of(P.ACTIVITY).alias("iatiidentifier"), F.struct(
            collapse_narratives(rec["title"]["narrative"]).alias("title_narrative"),
            rec["activity-status"]["@code"].alias("activitystatus_code"),
            last_date(rec["activity-date"], "3").alias("plannedend"), last_date(rec["activity-date"], "4").alias("actualend")).alias("state"))
    states = seen.filter("iatiidentifier IS NOT NULL").groupBy("file_path", "snapshot_date", "iatiidentifier").agg(
        F.min_by("state", "position").alias("state")).join(dates, ["file_path", "snapshot_date"])
    of_activity = Window.partitionBy("file_path", "iatiidentifier").orderBy("nth")
    goes_on = (F.lag("nth").over(of_activity) == F.col("nth") - 1) & F.lag("state").over(of_activity).eqNullSafe(F.col("state"))
    runs = states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(of_activity))
    return runs.groupBy("file_path", "iatiidentifier", "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "nth").alias("valid_to"), F.min_by("state", "nth").alias("state")) \
        .select("file_path", "iatiidentifier", "valid_from", "valid_to", "state.*")


def resolve_repeated_activities(spark: SparkSession, base: str) -> DataFrame:
    """One row per identifier: the record that was updated last, its spending, and that of the others.

    Counting ``spend_usd`` alone counts money once where an activity is published several times.
    """
    m = model(spark, base)
    latest = F.struct(to_instant(F.col("record")["@last-updated-datetime"]).alias("updated"), (-F.col("record_id")).alias("first"))
    records = m.activities.records.select(F.col("record_id").cast("string").alias("_link_activity"),
                                          identifier_of(P.ACTIVITY).alias("iatiidentifier"), latest.alias("latest")).filter("iatiidentifier IS NOT NULL")
    spend = m.augmented.filter(F.col("transactiontype_code").isin(*P.SPEND_TYPES)).groupBy("_link_activity").agg(F.sum("value_usd").alias("usd"))
    counted = stage(records.join(spend, "_link_activity", "left"), "record_spending")
    kept = counted.groupBy("iatiidentifier").agg(F.count(F.lit(1)).alias("records"), F.max("latest").alias("kept"))
    # Identifiers are summed in parts, so one with very many records does not fill a task.
    is_kept = F.col("latest").eqNullSafe(F.col("kept"))
    return counted.join(kept, "iatiidentifier").groupBy("iatiidentifier", "records").agg(
        F.max(F.when(is_kept, F.col("_link_activity"))).alias("kept_link"), F.sum(F.when(is_kept, F.col("usd"))).alias("spend_usd"),
        F.sum(F.when(~is_kept, F.col("usd"))).alias("repeated_usd")).select("iatiidentifier", "records", "kept_link", "spend_usd", "repeated_usd")
