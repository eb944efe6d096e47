"""Global ordering without a single partition: positions, tiles, percentiles.

A window ``ORDER BY`` without ``PARTITION BY`` (``ntile``, ``row_number``,
``percentile_cont``) makes Spark move every row into one task. Here the
rows are range-partitioned on the sort key instead and sorted inside each
partition; each row then gets its partition number and ordinal from
``monotonically_increasing_id`` (partition id in the upper 31 bits, record
number in the lower 33). The ordered table is checkpointed to the shared
checkpoint folder, which fixes the order and ids for every later read and
survives lost executors. Per-partition totals form a table with one row per
partition, a proven small bound, so it is broadcast back to give each row
its global position.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.session import scratch_root

_ORDINAL_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``pos_start`` and ``pos_end``: 1-based positions in ``order``.

    Without ``weight`` every row takes one position (``pos_start ==
    pos_end``). With ``weight`` a row stands for that many equal values and
    covers positions ``pos_start..pos_end``. ``order`` must be total (end
    with a unique column) for the positions to be reproducible.
    """
    scratch_root(df.sparkSession)
    n = _partitions(df, partitions)
    w = weight if weight is not None else F.lit(1).cast(T.LongType())
    ordered = (
        df.withColumn("_w", w)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    mask = (1 << _ORDINAL_BITS) - 1
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", _ORDINAL_BITS)).withColumn(
        "_ord", F.col("_mid").bitwiseAND(F.lit(mask))
    )
    if weight is None:
        ordered = ordered.withColumn("_cum", F.col("_ord") + 1)
    else:
        running = Window.partitionBy("_pid").orderBy("_ord").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ordered = ordered.withColumn("_cum", F.sum("_w").over(running))
    totals = ordered.groupBy("_pid").agg(F.sum("_w").alias("_part_w"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", F.coalesce(F.sum("_part_w").over(before), F.lit(0)).alias("_offset")
    )
    positioned = ordered.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn("pos_end", F.col("_offset") + F.col("_cum")).withColumn(
        "pos_start", F.col("pos_end") - F.col("_w") + 1
    ).drop("_mid", "_pid", "_ord", "_cum", "_offset", "_w")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """NTILE bucket (1-based) of a 1-based position among ``total`` rows.

    Buckets hold consecutive rows and differ in size by at most one, the
    larger ones first, exactly as the SQL ``NTILE`` function assigns them.
    """
    q = F.floor(total / F.lit(tiles)).cast("long")
    r = (total % F.lit(tiles)).cast("long")
    big = r * (q + 1)
    in_big = F.floor((position - 1) / (q + 1)) + 1
    in_small = r + F.floor((position - big - 1) / F.when(q > 0, q)) + 1
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")


def exact_percentiles(
    df: DataFrame,
    value: str,
    fractions: Sequence[float],
    scale: int = 2,
    partitions: int | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Exact continuous percentiles (linear interpolation), per ``by`` group.

    Equal values are first folded into (group, value, count) rows, so the
    ordered table has one row per distinct value of each group. Rows are
    ordered by group then value; a group's percentiles are found from the
    span of global positions it covers, so no group is gathered into one
    task. Column ``p<k>`` holds the percentile for ``fractions[k]`` as an
    exact decimal, unrounded. With ``weight`` each input row stands for
    that many equal values, so a table of value counts can be passed as
    is. Without ``by`` the result is one row (NULLs when there is no
    value); with ``by`` one row per group with a value and a non-NULL key.
    """
    by = list(by)
    w = F.col(weight) if weight is not None else F.lit(1)
    values = df.select(*by, F.col(value).alias("v"), w.cast(T.LongType()).alias("w")).filter(
        F.col("v").isNotNull()
    )
    freq = values.groupBy(*by, "v").agg(F.sum("w").alias("cnt")).filter(F.col("cnt") > 0)
    order = [F.col(b).asc() for b in by] + [F.col("v").asc()]
    ranked = global_positions(freq, order, F.col("cnt"), partitions)
    spans = ranked.groupBy(*by).agg(
        F.coalesce(F.min("pos_start"), F.lit(1)).alias("first_pos"),
        (F.coalesce(F.max("pos_end"), F.lit(0)) - F.coalesce(F.min("pos_start"), F.lit(1)) + 1).alias(
            "n"
        ),
    )
    targets = []
    for k, f in enumerate(fractions):
        h = F.lit(Decimal(str(f))) * (F.col("n") - 1)
        targets += [
            h.alias(f"h{k}"),
            F.floor(h).alias(f"lo{k}"),
            F.ceil(h).alias(f"hi{k}"),
        ]
    picks = spans.select(*by, "first_pos", "n", *targets)
    if by:
        # One row per group; adaptive execution broadcasts it when small.
        joined = ranked.join(picks, by)
    else:
        joined = ranked.crossJoin(F.broadcast(picks))

    def covers(end: str, k: int):
        idx = F.col("first_pos") + F.col(f"{end}{k}")
        return (F.col("pos_start") <= idx) & (idx <= F.col("pos_end"))

    aggs = []
    cond = F.lit(False)
    for k in range(len(fractions)):
        for end in ("lo", "hi"):
            aggs.append(F.max(F.when(covers(end, k), F.col("v"))).alias(f"{end}v{k}"))
            cond = cond | covers(end, k)
        aggs.append(F.first(f"h{k}").alias(f"h{k}"))
        aggs.append(F.first(f"lo{k}").alias(f"lo{k}"))
    found = joined.filter(cond).groupBy(*by).agg(*aggs)
    outs = []
    for k in range(len(fractions)):
        lo_v = F.col(f"lov{k}").cast(T.DecimalType(24, scale))
        hi_v = F.col(f"hiv{k}").cast(T.DecimalType(24, scale))
        frac = (F.col(f"h{k}") - F.col(f"lo{k}")).cast(T.DecimalType(24, 10))
        outs.append((lo_v + frac * (hi_v - lo_v)).alias(f"p{k}"))
    return found.select(*by, *outs)
