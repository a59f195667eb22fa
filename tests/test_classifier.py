"""The sector model against plain Python, and its held-out accuracy on the sf0.01 tables."""

import math
import random

import pytest
from pyspark.sql import functions as F
from aidlake.plans import reports as R

from .conftest import MEDIUM, SMALL


def test_texts_are_taken_apart_once(spark):
    """Predictions come from the words that were written, not from the texts again."""
    assert "Generate" not in R.sector_classifier(spark, SMALL)._jdf.queryExecution().toString()


def test_held_out_accuracy(spark):
    pred = R.sector_classifier(spark, MEDIUM)
    m = R.model(spark, MEDIUM)
    rec = F.col("record")
    first = F.try_element_at(F.filter(F.coalesce(rec["sector"], F.array()),
                                      lambda s: s["@vocabulary"].isNull() | (s["@vocabulary"] == "1")), F.lit(1))
    labels = m.activity_base.select("_link", first["@code"].alias("label"))
    held = pred.filter("held_out").join(labels, "_link")
    n, ok = held.agg(F.count(F.lit(1)), F.sum((F.col("label") == F.col("predicted_code")).cast("int"))).first()
    known = labels.filter("label IS NOT NULL")
    top = known.groupBy("label").count().agg(F.max("count")).first()[0] / known.count()
    assert n > 0
    assert ok / n >= 0.6
    assert ok / n > top
    assert pred.filter(~F.col("held_out")).count() == labels.filter("label IS NULL").count()
