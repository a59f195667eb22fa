"""Monthly exchange rates and conversion of values to US dollars.

The rate table is reduced to one rate per (month, currency) before it is
joined; that reduced table is bounded by months x currencies (it does not grow
with the activity data), so it is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.values import strip, year_month

# The monthly rates are broadcast up to this many rows.
MAX_BROADCAST_RATES = 1_000_000


def monthly_rates(exchange_rates: DataFrame) -> DataFrame:
    """(yearmonth, currency) → the rate of the month's latest observation.

    Rows need a valid ``yyyy-MM-dd`` date and a rate (0 is kept). Currency codes
    are trimmed and upper-cased; ties on date take the greatest rate.
    """
    d = strip("date")
    valid = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & d.try_cast("date").isNotNull() & F.col("rate").isNotNull()
    return (
        exchange_rates.filter(valid)
        .select(F.substring(d, 1, 7).alias("yearmonth"), F.upper(strip("currency")).alias("currency"),
                d.alias("_date"), F.col("rate").cast("double").alias("rate"))
        .groupBy("yearmonth", "currency")
        .agg(F.max(F.struct("_date", "rate"))["rate"].alias("rate"))
    )


def rate_floor_month(as_of: str) -> Column:
    """'yyyy-MM' of the reference date minus the floor period."""
    return year_month(F.date_sub(F.lit(as_of).cast("date"), P.RATE_FLOOR_DAYS))


def broadcast_rates(rates: DataFrame) -> DataFrame:
    """The rates, marked for broadcast if their number is small; beyond that Spark chooses the join."""
    return F.broadcast(rates) if rates.count() <= MAX_BROADCAST_RATES else rates


def with_usd(df: DataFrame, rates: DataFrame, value: str, currency: Column, valuedate: str,
             as_of: str = P.DEFAULT_AS_OF, prefix: str = "") -> DataFrame:
    """Adds ``{prefix}currency``, ``{prefix}yearmonth``, ``{prefix}rate_found``,
    ``{prefix}rate`` and ``{prefix}value_usd``.

    The month is the later of the value date's month and the floor month (the
    floor month when undated). Exactly ``USD`` keeps the value; a missing or
    zero rate gives null. ``rates`` must be the (broadcast) monthly table.
    """
    key_cur = F.upper(strip(currency))
    month = F.greatest(year_month(F.col(valuedate)), rate_floor_month(as_of))
    staged = (
        df.withColumn(prefix + "currency", currency)
        .withColumn(prefix + "yearmonth", month)
        .withColumn("_rate_cur", key_cur)
    )
    r = rates.select(F.col("yearmonth").alias("_rate_month"), F.col("currency").alias("_rate_key"),
                     F.col("rate").alias(prefix + "rate"), F.lit(True).alias(prefix + "rate_found"))
    joined = staged.join(
        r, (F.col(prefix + "yearmonth") == F.col("_rate_month")) & (F.col("_rate_cur") == F.col("_rate_key")), "left")
    rate = F.col(prefix + "rate")
    usd = (
        F.when(F.col(value).isNull(), F.lit(None))
        .when(F.col(prefix + "currency") == "USD", F.col(value))
        .when(rate.isNull() | (rate == 0), F.lit(None))
        .otherwise(F.col(value) / rate)
    ).cast("double")
    return (
        joined.withColumn(prefix + "value_usd", usd)
        .withColumn(prefix + "rate_found", F.coalesce(F.col(prefix + "rate_found"), F.lit(False)))
        .drop("_rate_month", "_rate_key", "_rate_cur")
    )


def effective_currency(own: Column, default: Column) -> Column:
    """The value's own currency, else the default; blank counts as absent."""
    return F.when(F.coalesce(strip(own), F.lit("")) != "", own).otherwise(
        F.when(F.coalesce(strip(default), F.lit("")) != "", default))


# The monthly rate table stated in SQL over the raw rate table (DuckDB dialect).
MONTHLY_RATES_SQL = """
WITH valid AS (
  SELECT trim(date) AS d, rate, upper(trim(currency)) AS c FROM exchange_rates
  WHERE rate IS NOT NULL AND regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_cast(trim(date) AS DATE) IS NOT NULL),
ranked AS (
  SELECT substr(d, 1, 7) AS yearmonth, c AS currency, rate,
         row_number() OVER (PARTITION BY substr(d, 1, 7), c ORDER BY d DESC, rate DESC) AS rn
  FROM valid)
SELECT yearmonth, currency, CAST(rate AS DOUBLE) AS rate FROM ranked WHERE rn = 1
"""
