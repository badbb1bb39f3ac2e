"""The recipient projection equals a brute-force least-squares fit per district."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicframe.plans import snap
from civicframe.sources.readers import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_projection_matches_numpy_fit(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    s, d = read_table(spark, data_dir, "snap"), read_table(spark, data_dir, "districts")
    got = {r.cd: r for r in snap.snap_recipient_projection(s, d).collect()}
    facts = snap.snap_enriched(s, d).where(F.col("bc_snap_recipients").isNotNull()).collect()
    series = {}
    for r in facts:
        series.setdefault(r.cd, []).append((int(r.Yr), r.bc_snap_recipients))
    assert set(got) == set(series)
    # All districts are projected to one September: the one after the latest of any district.
    next_year = 1 + max(year for points in series.values() for year, _ in points)
    for cd, points in series.items():
        points.sort()
        years = np.array([p[0] for p in points], dtype=float)
        values = np.array([p[1] for p in points], dtype=float)
        last_year, last_value = points[-1]
        if len(points) >= 2:
            slope, intercept = np.polyfit(years, values, 1)
            expected = max(0, round(intercept + slope * next_year))
        else:
            slope, expected = 0.0, max(0, last_value)
        r = got[cd]
        assert (r.n_years, r.last_year, r.last_recipients) == (len(points), last_year, last_value)
        assert r.projected_year == next_year
        assert abs(r.projected_recipients - expected) <= 1, cd
        assert r.slope_per_year == pytest.approx(slope, rel=1e-6, abs=1e-6)
