"""Grouping car parks by the shape of their day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.plans.marts import availability_fact
from lotwatch.plans.reports import site_hour_profile
from lotwatch.plans.staging import staging_from_tables

GROUPS = 3
HOURS = 24


def day_profiles(profile: DataFrame) -> DataFrame:
    """Each car park's mean free lots from hour 0 to 23, as shares of its highest.

    Car parks without a reading in some hour, or never with a free lot, have no profile.
    """
    hours = F.array_sort(F.collect_list(F.struct("hour_of_day", "avg_available_lots")))["avg_available_lots"]
    highest = F.array_max("lots")
    return (
        profile.where("avg_available_lots is not null").groupBy("CarParkID").agg(hours.alias("lots"))
        .where((F.size("lots") == HOURS) & (highest > 0))
        .select("CarParkID", F.transform("lots", lambda lots: lots / highest).alias("profile"))
    )


def _distance(centre: list[float]) -> Column:
    """Straight-line distance of the profile from a point."""
    squares = F.zip_with("profile", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: list[list[float]]) -> Column:
    """The nearest centre's distance and number; the lower number where two are as near."""
    return F.array_min(F.array(*[
        F.struct(_distance(c).alias("distance"), F.lit(i).cast("long").alias("usage_group"))
        for i, c in enumerate(centres)
    ]))


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """The profile farthest from all centres, or None if each is one of them."""
    far = profiles.agg(F.max(F.struct(_nearest(centres)["distance"].alias("distance"), "profile")).alias("far"))
    found = far.first()["far"]
    return found["profile"] if found and found["distance"] > 0 else None


def usage_groups(profiles: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Put every car park into the group whose mean profile is nearest to its own.

    Starts from profiles far from each other and moves the centres to their members' mean until no car
    park changes its group. A group that loses all members starts again at the profile farthest from
    all centres. Returns CarParkID, usage_group and the distance to the group's centre. With fewer
    different profiles than ``groups``, each is a group.
    """
    profiles = profiles.checkpoint()
    first = profiles.agg(F.min("profile")).first()[0]
    if first is None:
        return profiles.select("CarParkID", F.lit(0).cast("long").alias("usage_group"), F.lit(0.0).alias("distance"))
    centres = [first]
    while len(centres) < groups and (far := _farthest(profiles, centres)):
        centres.append(far)
    means = [F.avg(F.col("profile")[hour]).alias(f"h{hour}") for hour in range(HOURS)]
    while True:
        found = profiles.groupBy(_nearest(centres)["usage_group"].alias("usage_group")).agg(*means).collect()
        moved = {row["usage_group"]: [row[f"h{hour}"] for hour in range(HOURS)] for row in found}
        new = list(moved.values())
        while len(new) < len(centres):
            new.append(_farthest(profiles, new))
        still = len(moved) == len(centres) and all(
            abs(a - b) < 1e-12 for number, centre in moved.items() for a, b in zip(centre, centres[number])
        )
        if still:
            return profiles.select("CarParkID", _nearest(centres).alias("nearest")).select(
                "CarParkID", "nearest.usage_group", "nearest.distance"
            )
        centres = [moved[i] for i in range(len(centres))] if len(moved) == len(centres) else new


def usage_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three groups of car parks with similar days."""
    return usage_groups(day_profiles(site_hour_profile(availability_fact(staging_from_tables(spark, tables_dir)))))
