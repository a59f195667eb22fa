"""Version 1 elements that only some dictionaries of the standard list."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aidlake import profile as P
from aidlake.operators import upgrade as U
from aidlake.sources.standard import Node


def _node(name, *children, repeatable=False):
    return Node(name=name, is_attribute=name.startswith("@"), repeatable=repeatable, leaf_type="string", docs=None, position=0,
                children=list(children))


def _upgraded(spark, root, record):
    src, rt = U.parse_type(root, P.ACTIVITY), U.record_type(root)
    df = spark.createDataFrame([(record,)], "x string").select(F.from_json("x", StructType([StructField("r", src)]))["r"].alias("r"))
    return df.select(U.upgrade_v1_activity(F.col("r"), src, rt).alias("r")).first()["r"].asDict(recursive=True)


def test_flags_take_their_later_name(spark):
    names = ("location", "other-identifier", "document-link")
    flags = _node("other-flags", _node("@code"), _node("@significance"), repeatable=True)
    record = '{"r": {"crs-add": {"aidtype-flag": [{"@code": "1", "@significance": "2"}, {"@code": "3"}]}}}'
    with_flags = _upgraded(spark, _node("iati-activity", _node("crs-add", flags, _node("@x"))), record)
    assert with_flags["crs-add"]["other-flags"] == [{"@code": "1", "@significance": "2"}, {"@code": "3", "@significance": None}]
    without = _upgraded(spark, _node("iati-activity", _node("crs-add", _node("@x"))), record)
    assert without["crs-add"] == {"@x": None}
