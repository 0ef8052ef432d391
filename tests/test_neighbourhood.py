"""Aggregates within a distance, and churn that spreads, against all pairs.

All customers and places here are made up for the tests.
"""

import math
import random

import pytest
from cinemetry.operators.neighbourhood import aggregate_within


def km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in c] for c in (a, b))
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


@pytest.mark.parametrize("centre, spread, radius", [((40, -74), 0.05, 3.0), ((0, 180), 0.3, 20.0), ((89.99, 0), 0.02, 2.0), ((10, 10), 0.001, 50.0)])
def test_aggregates_match_all_pairs(spark, centre, spread, radius):
    r = random.Random(5)
    place = lambda: (min(90.0, centre[0] + r.gauss(0, spread)), (centre[1] + r.gauss(0, spread * (5000 if centre[0] > 89 else 1)) + 180) % 360 - 180)
    points = [(*place(), r.randrange(1000)) for _ in range(900)]
    points += points[:20]
    centres = [(i, *place()) for i in range(60)] + [(60, *points[0][:2]), (61, -80.0, 5.0)]
    found = aggregate_within(spark.createDataFrame(centres, "id long, lat double, lon double"),
                             spark.createDataFrame(points, "lat double, lon double, v long").selectExpr("*", "v as low", "v as high"),
                             radius, {"v": "sum", "low": "min", "high": "max"}).collect()
    want = {}
    for i, *at in centres:
        near = [v for *there, v in points if km(at, there) <= radius]
        if near:
            want[i] = (sum(near), min(near), max(near))
    assert {x.id: (x.v, x.low, x.high) for x in found} == want
