"""Text readers: numbers, date-times, narratives."""

from pyspark.sql import functions as F

from aidlake.functions.values import collapse_narratives, to_datetime, to_number


def test_numbers(spark):
    df = spark.createDataFrame([("1",), (" 2.5 ",), ("-3",), ("1,250.00",), ("abc",), ("",), (None,), ("5.",)], "v string")
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got == [1.0, 2.5, -3.0, None, None, None, None, None]


def test_datetimes(spark):
    df = spark.createDataFrame([("2024-01-30",), ("2024-01-30T10:11:12Z",), ("2024-01-30T10:11:12-05:00",),
                                ("2024-01-30T10:11:12+01:00",), ("2021-02-30",), ("",), ("30/01/2024",)], "v string")
    got = [r[0] for r in df.select(to_datetime("v").cast("string")).collect()]
    assert got == ["2024-01-30 00:00:00", "2024-01-30 10:11:12", "2024-01-30 10:11:12", None, None, None, None]


def test_narratives(spark):
    df = spark.sql("""SELECT array(named_struct('$', ' Title narrative ', '@xml:lang', 'en'),
                                   named_struct('$', CAST(NULL AS STRING), '@xml:lang', CAST(NULL AS STRING)),
                                   named_struct('$', 'Bare', '@xml:lang', CAST(NULL AS STRING))) AS n,
                             CAST(array() AS array<struct<`$`:string,`@xml:lang`:string>>) AS e""")
    got = df.select(collapse_narratives("n"), collapse_narratives("e")).first()
    assert got[0] == "EN: Title narrative, Bare"
    assert got[1] is None
