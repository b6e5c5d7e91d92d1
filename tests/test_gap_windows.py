"""Day-gap windows longer than those of the standard recipe."""

import datetime as dt
import random

import pytest

from panelforge.operators.entity import gap_summary
from panelforge.spec import PanelSpec


def test_long_windows_and_fifth_latest_gap(spark):
    rng, rows = random.Random(1), []
    for e in range(25):
        day = dt.date(2020, 1, 1)
        for i in range(rng.randint(1, 25)):
            day += dt.timedelta(rng.choice([0, 0, 0, 7, 30]))
            rows.append((f"e{e}", day, i))
    df = spark.createDataFrame(rows, "id string, d date, n int")
    got = {r["id"]: r for r in gap_summary(df, PanelSpec(entity="id", time="d", tiebreak=("n",)), windows=(1, 6), recent=(1, 5)).collect()}
    for e in {r[0] for r in rows}:
        days = [r[1] for r in rows if r[0] == e]
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        means = [sum(gaps[i - 5:i + 1]) / 6 for i in range(5, len(gaps))]
        assert got[e]["__rg5"] == (gaps[-5] if len(gaps) >= 5 else None)
        assert got[e]["__g6_max"] == (pytest.approx(max(means)) if means else None)
        assert got[e]["__g6_mean"] == (pytest.approx(sum(means) / len(means)) if means else None)
