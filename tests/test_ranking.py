"""Distributed positions, tiles and percentiles against brute force."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stagewise.operators.ranking import exact_percentiles, global_positions, tile_of


def _ntile(n_rows: int, tiles: int) -> list[int]:
    """Reference NTILE: first n % tiles buckets get one extra row."""
    q, r = divmod(n_rows, tiles)
    out = []
    for b in range(tiles):
        out += [b + 1] * (q + (1 if b < r else 0))
    return out


@pytest.mark.parametrize("n_rows", [1, 3, 9, 10, 11, 23, 257])
def test_positions_and_tiles(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    # Many ties in value; the unique id makes the order total.
    pdf = pd.DataFrame({"id": np.arange(n_rows), "v": rng.integers(0, 5, n_rows)})
    df = spark.createDataFrame(pdf)
    ranked = global_positions(df, [F.col("v").desc(), F.col("id").asc()], partitions=3)
    ranked = ranked.withColumn("tile", tile_of(F.col("pos_end"), F.lit(n_rows), 10))
    got = ranked.select("id", "pos_end", "tile").toPandas().sort_values("pos_end")
    want = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    assert got["id"].tolist() == want["id"].tolist()
    assert got["pos_end"].tolist() == list(range(1, n_rows + 1))
    assert got["tile"].tolist() == _ntile(n_rows, 10)


@pytest.mark.parametrize(
    "values",
    [
        [Decimal("5.00")],
        [Decimal("1.00"), Decimal("2.00")],
        [Decimal("0.01"), Decimal("0.01"), Decimal("0.01"), Decimal("9.99")],
        [None if x is None else Decimal(str(x)) for x in [3.1, 3.1, 2.75, 100.0, 0.5, 42.42, 42.42, 7.0, None]],
    ],
)
def test_exact_percentiles_match_linear_interpolation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(10,2)")
    got = exact_percentiles(df, "v", [0.25, 0.5, 0.75, 0.9], partitions=2).first()
    clean = sorted(float(v) for v in values if v is not None)
    for k, f in enumerate([0.25, 0.5, 0.75, 0.9]):
        want = np.percentile(clean, f * 100, method="linear")
        assert float(got[f"p{k}"]) == pytest.approx(want, abs=1e-9)


def test_exact_percentiles_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v decimal(10,2)")
    assert exact_percentiles(df, "v", [0.5]).first()["p0"] is None
