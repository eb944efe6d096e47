"""Raw event CSV files: an exact round trip through the typed load."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from stagewise.schema import EVENT_COLUMNS
from stagewise.sources import csv_files

# Made-up lines for the test: a comma and a doubled quote inside quoted
# values, spaces around an id, and a brand with a trailing space.
EXTRA = [
    ("2019-Oct.csv", 90001, "2019-10-05 08:00:00 UTC", "view", "7", "2100000000000000001",
     'kitchen,"tools"', "acme ", "1.00", " 9 ", "s-x"),
    ("2019-Nov.csv", 90002, "2019-11-05 08:00:00 UTC", "cart", "8", "", "", "", "", "10", "s-y"),
]


def _write_files(text_pdf: pd.DataFrame, folder: str) -> list[str]:
    paths = []
    for name, part in text_pdf.groupby("source_file"):
        path = os.path.join(folder, name)
        part.sort_values("line_no")[EVENT_COLUMNS].to_csv(path, index=False, na_rep="")
        paths.append(path)
    return paths


def test_header_in_another_order_fails(spark, scratch):
    path = os.path.join(scratch, "2019-Oct.csv")
    cols = list(reversed(EVENT_COLUMNS))
    pd.DataFrame([["x"] * len(cols)], columns=cols).to_csv(path, index=False)
    with pytest.raises(Exception):
        csv_files.read_event_csv(spark, [path]).collect()
