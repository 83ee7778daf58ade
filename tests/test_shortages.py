"""Full car parks without a free lot nearby, on a small worked example."""

from lotwatch.plans.shortages import FIRST_CHOICES, shortage_hotspots
from lotwatch.plans.staging import staging
from tests.rows import raw_frame, ts

PLACES = {"full": (1.30, 103.80), "near": (1.31, 103.80), "far": (1.40, 103.80)}


def _reading(park, time, lots, lot_type="C"):
    lat, lon = PLACES[park]
    return {"timestamp": ts(f"2025-03-15 {time}"), "CarParkID": park, "LotType": lot_type,
            "AvailableLots": lots, "Latitude": lat, "Longitude": lon}


def test_only_a_recent_free_lot_of_the_same_type_nearby_counts(spark):
    rows = [_reading("full", f"{hour}:{minute}:00", lots) for hour, minute, lots in (
        ("01", "00", 0), ("01", "30", 4), ("02", "00", 0), ("02", "10", 1), ("03", "00", 0), ("04", "00", 9), ("05", "00", 0))]
    rows += [
        _reading("near", "00:30:00", 1),       # 30 minutes old at 01:00: served
        _reading("near", "02:00:00", 0),       # full at the same moment: unserved
        _reading("near", "02:29:59", 5),       # too old at 03:00: unserved
        _reading("near", "05:00:00", 5, "H"),  # another lot type: unserved
        _reading("far", "04:59:00", 50),
    ]
    result = {(r.CarParkID, r.LotType): tuple(r)[2:] for r in shortage_hotspots(staging(raw_frame(spark, rows))).collect()}
    # When "near" was full at 02:00, "full" had no free lot either.
    assert result == {("full", "C"): (4, 3, 0.75, 1), ("near", "C"): (1, 1, 1.0, 2)}


def test_farther_car_parks_serve_what_the_nearest_leave(spark):
    def reading(park, lots, north):
        return {"timestamp": ts("2025-03-15 01:00:00"), "CarParkID": park, "LotType": "C", "AvailableLots": lots,
                "Latitude": 1.30 + north, "Longitude": 103.80}

    rows = [reading("full", 0, 0.0), reading("last", 3, 0.03)]
    rows += [reading(f"near{i}", 0, 0.0001 * (i + 1)) for i in range(FIRST_CHOICES + 1)]
    result = shortage_hotspots(staging(raw_frame(spark, rows))).collect()
    assert len(result) == FIRST_CHOICES + 2
    assert {tuple(r)[2:] for r in result} == {(1, 0, 0.0, 1)}
