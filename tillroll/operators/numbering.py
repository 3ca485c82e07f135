"""Exact global row numbers and equal-count tiles without a single partition.

Spark's ``row_number()`` or ``ntile()`` over an unpartitioned window moves
every row into one task.  Here the frame is range-partitioned on the full sort
key, sorted inside each range and checkpointed, so the partitions are fixed.
A per-range count table (one row per range) gives each range its offset, and a
row's number is its range offset plus its index inside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def with_positions(df: DataFrame, order: list[Column | str], name: str = "_r",
                   ranges: int | None = None) -> DataFrame:
    """Add ``name``, the zero-based position of each row in ``order``, and
    ``_n``, the row count.  ``order`` must be a total order (add a tie-breaker).
    """
    spark = df.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    every = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a bounded table, so the window and broadcast are cheap.
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(every).alias("_n"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def row_numbers(df: DataFrame, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """1..N in ``order`` without gaps."""
    return with_positions(df, order, "_r").withColumn(name, F.col("_r") + 1).drop("_r", "_n")


def tile_starts(count: int, tiles: int) -> list[int]:
    """Zero-based positions of the first rows of tiles 2, 3, ... as ``ntile`` deals ``count`` rows."""
    size, larger = divmod(count, tiles)
    starts = [k * size + min(k, larger) for k in range(1, tiles)]
    return [start for start in starts if start < count]


def ntile_scores(df: DataFrame, measures: dict[str, Column], tie: str, tiles: int = 5,
                 accuracy: int = 10_000) -> DataFrame:
    """Add for each of ``measures`` the tile 1..tiles of a row, as ``ntile`` would
    in ascending order of the measure and then of the unique column ``tie``.

    Only the first row of each tile has to be found.  Approximate quantiles
    give a narrow span of values that holds it, exact counts say where the span
    starts, and only rows inside the spans are sorted.  A span that the counts
    show to miss its row is widened to all rows.  ``df`` is read several times,
    so it should be stored; measures and ``tie`` are never NULL.
    """
    keys = {name: f"_m{i}" for i, name in enumerate(measures)}
    values = df.select(F.col(tie).alias("_tie"), *[measures[name].alias(key) for name, key in keys.items()])
    count = df.count()
    starts = tile_starts(count, tiles)
    borders: dict[str, list] = {key: [] for key in keys.values()}
    if starts:
        slack = 2 / accuracy
        shares = [min(max(start / count + d, 0.0), 1.0) for start in starts for d in (-slack, slack)]
        near = values.agg(*[F.percentile_approx(key, shares, accuracy).alias(key) for key in borders]).first()
        spans = [(key, start, near[key][2 * i], near[key][2 * i + 1]) for key in borders for i, start in enumerate(starts)]
        counts = values.agg(*[
            F.count_if(test) for key, _, low, high in spans for test in (F.col(key) < F.lit(low), F.col(key) <= F.lit(high))
        ]).first()
        inside, wanted, before = [], {}, 0
        for i, (key, start, low, high) in enumerate(spans):
            below, up_to = counts[2 * i], counts[2 * i + 1]
            held = F.col(key).between(F.lit(low), F.lit(high))
            if not below <= start < up_to:
                below, up_to, held = 0, count, F.lit(True)
            inside.append(F.when(held, F.lit(i)))
            wanted[before + start - below] = key
            before += up_to - below
        rows = values.select("*", F.explode(F.array_compact(F.array(*inside))).alias("_span"))
        measure = {key: [i for i, span in enumerate(spans) if span[0] == key] for key in borders}
        order = ["_span", *[F.when(F.col("_span").isin(own), F.col(key)) for key, own in measure.items()], "_tie"]
        for row in with_positions(rows, order, "_place").where(F.col("_place").isin(list(wanted))).collect():
            key = wanted[row["_place"]]
            borders[key].append((row[key], row["_tie"]))

    def tile(value: Column, firsts: list) -> Column:
        reached = [(value > F.lit(v)) | ((value == F.lit(v)) & (F.col(tie) >= F.lit(t))) for v, t in firsts]
        return sum((r.cast("int") for r in reached), F.lit(1))

    return df.withColumns({name: tile(measures[name], borders[key]) for name, key in keys.items()})


BLOCK_BITS = 16


def block_of(pos: Column) -> Column:
    """The block of 2^16 consecutive row slots that a file position lies in."""
    return F.floor(pos / F.lit(2**BLOCK_BITS)).cast("decimal(38,0)")


def numbers_in_block(df: DataFrame, name: str, pos: str = "_pos") -> DataFrame:
    """1..N in file-position order, for frames whose positions all lie in one block.

    These need no offsets, and so a small part of the steps of :func:`file_order_numbers`.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(block_of(F.col(pos))).orderBy(pos)).cast("bigint"))


def file_order_numbers(df: DataFrame, name: str, pos: str = "_pos") -> DataFrame:
    """1..N in file-position order, for frames keyed by a unique position.

    Positions fall into fixed blocks of at most 2^16 consecutive row slots,
    and blocks into superblocks of 2^16 blocks.  Rows are counted per block;
    each block's offset is the rows of earlier superblocks (a running sum
    over one row per superblock, a tiny table) plus the rows of earlier
    blocks in its superblock (a window over at most 2^16 blocks).  Each row
    is then numbered inside its block by a window whose partitions hold at
    most 2^16 rows, so a very large drop is spread over many tasks and
    nothing needs to be sampled or materialised.
    """
    span = F.lit(2**BLOCK_BITS)
    keyed = df.withColumn("_block", block_of(F.col(pos)))
    counts = keyed.groupBy("_block").agg(F.count(F.lit(1)).alias("_cnt")).withColumn(
        "_super", F.floor(F.col("_block") / span).cast("decimal(38,0)")
    )
    supers = counts.groupBy("_super").agg(F.sum("_cnt").alias("_scnt"))
    before_super = Window.orderBy("_super").rowsBetween(Window.unboundedPreceding, -1)
    super_off = supers.select("_super", F.coalesce(F.sum("_scnt").over(before_super), F.lit(0)).alias("_soff"))
    before_block = Window.partitionBy("_super").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.withColumn("_boff", F.coalesce(F.sum("_cnt").over(before_block), F.lit(0)))
        .join(super_off, "_super")
        .select("_block", (F.col("_soff") + F.col("_boff")).alias("_off"))
    )
    inner = F.row_number().over(Window.partitionBy("_block").orderBy(pos))
    return (
        keyed.withColumn("_in", inner)
        .join(offsets, "_block")
        .withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint"))
        .drop("_block", "_in", "_off")
    )
