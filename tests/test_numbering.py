"""Distributed numbering and tiles equal Spark's one-partition window
functions, at several partition counts and with heavy ties."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.numbering import (
    block_of,
    file_order_numbers,
    ntile_scores,
    numbers_in_block,
    row_numbers,
    with_positions,
)


@pytest.mark.parametrize("accuracy", [10_000, 10])
@pytest.mark.parametrize("n", [0, 1, 4, 6, 23, 3000])
def test_tiles_match_builtin_ntile(spark, n, accuracy):
    df = spark.range(n).select("id", (F.col("id") % 7).alias("v"), F.expr("CAST(id * 7919 % 1000 AS DECIMAL(12, 2)) / 4").alias("w"))
    measures = {"tv": F.col("v"), "tw": -F.col("w"), "same": F.lit(1)}
    ours = ntile_scores(df.repartition(3), measures, "id", accuracy=accuracy).select("id", *measures)
    want = df.select("id", *[F.ntile(5).over(Window.orderBy(m, "id")).alias(name) for name, m in measures.items()])
    assert sorted(ours.collect()) == sorted(want.collect())


@pytest.mark.parametrize("ranges", [1, 5, 16])
def test_row_numbers_are_gapless_and_ordered(spark, ranges):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        got = row_numbers(df, [F.col("k")], "rn").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted((r.k, r.rn) for r in got) == [(i, i + 1) for i in range(5000)]


def test_positions_include_count(spark):
    df = spark.range(10).select("id")
    got = with_positions(df, [F.col("id")], "_r").select("_r", "_n").collect()
    assert sorted(got) == [(i, 10) for i in range(10)]


def test_numbers_in_one_block_equal_those_with_offsets(spark):
    rows = spark.range(500).select(((F.col("id") * 7919) % 500 * 3 + 7 * 2**16).cast("decimal(38,0)").alias("_pos"))
    assert rows.select(block_of(F.col("_pos"))).distinct().count() == 1
    ours = numbers_in_block(rows, "n")
    assert ours.schema["n"].dataType == file_order_numbers(rows, "n").schema["n"].dataType
    assert sorted(ours.collect()) == sorted(file_order_numbers(rows, "n").collect())
