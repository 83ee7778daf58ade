"""Groups of car parks by the shape of their day."""

import math
import random

from lotwatch.plans.usage import day_profiles, usage_groups


def test_no_car_park_is_nearer_to_another_group(spark):
    rng = random.Random(5)
    shapes = {i: [rng.random() + (2 if (h + 8 * (i % 3)) % 24 < 8 else 0) for h in range(24)] for i in range(40)}
    rows = [(str(i), h, lots * (i + 1)) for i, shape in shapes.items() for h, lots in enumerate(shape)]
    rows += [("short", h, 5.0) for h in range(23)] + [("full", h, 0.0) for h in range(24)]
    rows += [("null", h, None if h == 4 else 1.0) for h in range(24)] + [("copy", h, v) for h, v in enumerate(shapes[7])]
    profiles = day_profiles(spark.createDataFrame(rows, "CarParkID string, hour_of_day long, avg_available_lots double"))
    profile = {r.CarParkID: r.profile for r in profiles.collect()}
    found = {r.CarParkID: r for r in usage_groups(profiles).collect()}
    assert set(found) == set(profile) == {*map(str, range(40)), "copy"}
    assert found["copy"].usage_group == found["7"].usage_group
    members = {g: [profile[p] for p, r in found.items() if r.usage_group == g] for g in {r.usage_group for r in found.values()}}
    assert len(members) == 3
    centres = {g: [sum(column) / len(of) for column in zip(*of)] for g, of in members.items()}
    for park, row in found.items():
        own = math.dist(profile[park], centres[row.usage_group])
        assert abs(row.distance - own) < 1e-9
        assert all(own <= math.dist(profile[park], centre) + 1e-6 for centre in centres.values())


def test_few_or_no_profiles(spark):
    flat = spark.createDataFrame([(c, [1.0] * 24) for c in "ab"], "CarParkID string, profile array<double>")
    assert {(r.usage_group, r.distance) for r in usage_groups(flat).collect()} == {(0, 0.0)}
    assert usage_groups(flat.limit(0)).count() == 0
