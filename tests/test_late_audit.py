"""Arrival-order lateness against a row-by-row scan of the file."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from stagewise.streaming import jobs as sj


def test_late_event_audit_matches_scan(spark, scratch, monkeypatch):
    monkeypatch.setattr(sj, "BLOCK_ROWS", 7)
    base = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)
    offsets_min = [0, 10, 200, 30, 250, 251, None, 100, 400, 401, 150, 5000, 60, 4990, 2000]
    times = [None if m is None else base + dt.timedelta(minutes=m) for m in offsets_min]
    path = os.path.join(scratch, "arrivals.parquet")
    pq.write_table(pa.table({"event_time": pa.array(times, pa.timestamp("us", tz="UTC"))}), path)

    got = {r["event_date"]: r for r in sj.late_event_audit(spark.read.parquet(path)).collect()}

    seen = None
    rows = []
    for t in times:
        if t is None:
            continue
        lateness = (seen - t).total_seconds() if seen is not None else 0
        rows.append((t.date(), lateness > 3600, lateness))
        seen = t if seen is None else max(seen, t)
    want = pd.DataFrame(rows, columns=["d", "late", "lateness"])
    for day, g in want.groupby("d"):
        r = got[day]
        assert r["total_rows"] == len(g)
        assert r["late_rows"] == int(g["late"].sum())
        late = g[g["late"]]
        assert r["max_lateness_sec"] == (int(late["lateness"].max()) if len(late) else None)
