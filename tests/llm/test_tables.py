"""Large rows are parted by a small filter before they are joined."""

from __future__ import annotations

from pyspark.sql import functions as F

from orgspark.llm import tables


def test_rows_without_a_partner_stay_where_they_are(spark):
    rows = spark.range(20000).withColumn("bits", F.concat(F.lit("text "), "id"))
    keys = rows.where("id % 7 = 0").select(F.xxhash64("bits").alias("key"))
    near, far = (part.toPandas() for part in tables.parted(rows, F.xxhash64("bits"), keys))
    assert list(near.columns) == list(far.columns) == rows.columns
    assert sorted([*near["id"], *far["id"]]) == list(range(20000))
    assert not (far["id"] % 7 == 0).any()
    assert (near["id"] % 7 != 0).sum() < 20000 / 12


def test_no_keys_and_null_keys(spark):
    rows = spark.createDataFrame([(1, None), (2, "a")], "id long, text string")
    near, far = tables.parted(rows, F.xxhash64("text"), spark.createDataFrame([], "key long"))
    assert (near.count(), far.count()) == (0, 2)
    near, far = tables.parted(rows, F.length("text").cast("long"), spark.createDataFrame([(1,)], "key long"))
    assert ([r.id for r in near.collect()], [r.id for r in far.collect()]) == ([2], [1])
