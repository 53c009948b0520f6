"""How incidents spread over posts that open and close: each goes to the nearest post open on its day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_M, haversine_m
from blotter.functions.time import event_time_ntz
from blotter.operators.neighbours import near_totals, on_map
from blotter.session import stored

#: First search distance in metres, and how much further each next search looks.
FIRST_M = 300.0
WIDER = 5


def nearest_open_posts(visits: DataFrame, posts: DataFrame) -> DataFrame:
    """(latitude, longitude, day, post_id, distance_m) for each distinct place and day of ``visits``.

    ``posts`` has post_id, latitude, longitude, opened_on and closed_on; a null
    date leaves that end open, and a post is closed on the day ``closed_on``.
    Of posts at the same distance the one with the lowest id is taken.

    Places are searched for within a short distance first.  Only those without
    an open post there go on to the next, wider search, so few meet many posts.
    """
    left = visits.select("latitude", "longitude", "day").distinct()
    found, within = None, FIRST_M
    while True:
        last = within >= math.pi * EARTH_RADIUS_M
        day, opened, closed = F.col("a.day"), F.col("b.opened_on"), F.col("b.closed_on")
        is_open = F.coalesce(opened <= day, F.lit(True)) & F.coalesce(day < closed, F.lit(True))
        apart = haversine_m(lat1=F.col("a.latitude"), lon1=F.col("a.longitude"), lat2=F.col("b.latitude"), lon2=F.col("b.longitude"))
        best = F.min(F.struct(apart.alias("distance_m"), F.col("b.post_id").alias("post_id"))).alias("best")
        # Posts are few, so they are listed in many small cells and a place meets hardly any that are too far.
        near = near_totals(left, posts, min(within, 1.01 * math.pi * EARTH_RADIUS_M), [], best, where=is_open, cell_edge=1)
        near = stored(near.select("latitude", "longitude", "day", "best.post_id", "best.distance_m"), "nearest-posts")
        found = near if found is None else found.union(near)
        if last:
            return found
        left = stored(left.join(near, ["latitude", "longitude", "day"], "left_anti"), "unserved-places")
        if left.isEmpty():
            return found
        within *= WIDER


def post_workload(clean: DataFrame, posts: DataFrame) -> DataFrame:
    """For every post the number of dated incidents it was the nearest open post to, and their mean distance."""
    dated = on_map(clean).select("latitude", "longitude", F.to_date(event_time_ntz("date")).alias("day")).where("day is not null")
    visits = stored(dated.groupBy("latitude", "longitude", "day").agg(F.count("*").alias("n")), "visits")
    served = visits.join(nearest_open_posts(visits, on_map(posts)), ["latitude", "longitude", "day"])
    counts = served.groupBy("post_id").agg(
        F.sum("n").alias("crimes_count"), (F.sum(F.col("distance_m") * F.col("n")) / F.sum("n")).alias("mean_distance_m")
    )
    joined = posts.select("post_id").join(counts, "post_id", "left")
    return joined.select("post_id", F.coalesce("crimes_count", F.lit(0)).alias("crimes_count"), "mean_distance_m")
