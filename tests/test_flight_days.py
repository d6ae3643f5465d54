"""Delays so far that day, and clusters of weighted points, on small tables worked out by hand."""

import numpy as np

from tarmac.operators import stats
from tarmac.plans import modelling, presets
from tarmac.sources.landing import load_flights


def test_delay_so_far(spark):
    # planned at 10:00, 10:00, 9:50 and 11:35: the second and third leave at the same moment
    rows = [(1, 1000, 0, 0), (2, 1000, 10, 0), (3, 950, 20, 0), (4, 1135, 5, 0), (5, 900, 9, 1), (6, 900, None, 0), (7, 2500, 1, 0)]
    flights = spark.createDataFrame(
        [(1, line, 2004, 2, 29, "AA", t, d, c) for line, t, d, c in rows] + [(1, 8, 2003, 2, 29, "AA", 900, 1, 0)],
        "delivery_id long, line_number long, Year int, Month int, DayofMonth int, UniqueCarrier string, "
        "CRSDepTime int, DepDelay int, Cancelled int",
    )
    got = {r.line_number: (r.n_before, r.mean_delay_before) for r in stats.delay_so_far(flights).collect()}
    assert got == {1: (0, None), 2: (1, 0.0), 3: (1, 0.0), 4: (3, 10.0)}


def test_clusters_with_delay_are_at_rest(spark, small_dir):
    table = modelling.kmeans_with_delay_clusters(spark, small_dir, k=3).toPandas()
    rows = presets.clean_rows(load_flights(spark, small_dir), presets.FINAL).rows
    points = rows.select("DepTime", "CRSArrTime", "label").toPandas().to_numpy(float)
    centres = table[["centre_dep", "centre_arr", "centre_delay"]].to_numpy()
    nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    for i, centre in enumerate(centres):
        assert table.n[i] == (nearest == i).sum()
        assert np.allclose(points[nearest == i].mean(0), centre)
