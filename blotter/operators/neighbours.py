"""Incidents near one another in space and time: repeats within days, and hot spots.

Both work on distinct positions, each with its number of incidents.  Near
positions find each other through cubic cells of space around the points of
the unit sphere, which need no special care at the poles or the date line.
The denser the incidents, the more pairs of near ones there are, so pairs are
counted where they are found and never written or exchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_M, haversine_m
from blotter.functions.time import event_seconds
from blotter.operators.components import connected_components
from blotter.session import stored

#: Edge of a cell as a multiple of the distance looked for.
CELL_EDGE = 4
#: A position with more distinct times than this in one period is not compared time by time.
BUSY = 256
_AXES = ("cell_x", "cell_y", "cell_z")


def on_map(df: DataFrame) -> DataFrame:
    """Rows whose latitude is within -90 to 90 and longitude within -180 to 180."""
    return df.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def _axes() -> dict[str, Column]:
    """The position as a point of the unit sphere."""
    phi, lam = F.radians("latitude"), F.radians("longitude")
    return dict(zip(_AXES, (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)), strict=True))


def _met(seekers: DataFrame, places: DataFrame, within_m: float, on: list[str], where: Column | None, cell_edge: float) -> DataFrame:
    """``near_pairs`` with the columns by which they met: ``on`` and the seeker's cell."""
    reach = within_m / EARTH_RADIUS_M * (1 + 1e-9) + 1e-12
    edge = reach * cell_edge

    def cell(x: Column) -> Column:
        return F.floor((x + 1) / edge).cast("bigint")

    points = _axes().items()
    sought = seekers.select(
        F.struct("*").alias("a"), *on, *[cell(x).alias(axis) for axis, x in points], *[x.alias(f"a_{axis}") for axis, x in points]
    )
    listed = places.select(
        F.struct("*").alias("b"), *on, *[F.sequence(cell(x - reach), cell(x + reach)).alias(axis) for axis, x in points],
        *[x.alias(f"b_{axis}") for axis, x in points],
    )
    for axis in _AXES:
        listed = listed.withColumn(axis, F.explode(axis))
    # The straight line through the sphere settles all pairs but those at the very limit, without trigonometry.
    straight = sum((F.col(f"a_{axis}") - F.col(f"b_{axis}")) * (F.col(f"a_{axis}") - F.col(f"b_{axis}")) for axis in _AXES)
    limit = _chord(within_m)
    apart = haversine_m(lat1=F.col("a.latitude"), lon1=F.col("a.longitude"), lat2=F.col("b.latitude"), lon2=F.col("b.longitude"))
    near = (straight <= (limit + 1e-12) ** 2) & ((straight < max(limit - 1e-12, 0.0) ** 2) | (apart <= within_m))
    return sought.join(listed, [*on, *_AXES]).where(near if where is None else where & near)


def _chord(within_m: float) -> float:
    """Length of the straight line between two points of the unit sphere that are ``within_m`` metres apart on the Earth."""
    return 2 * math.sin(min(within_m / EARTH_RADIUS_M, math.pi) / 2)


def near_pairs(
    seekers: DataFrame, places: DataFrame, within_m: float, on: list[str], where: Column | None = None, cell_edge: float = CELL_EDGE
) -> DataFrame:
    """Structs ``a`` and ``b`` of every seeker and place at most ``within_m`` metres apart with equal ``on`` columns.

    Each seeker looks in its own cell; each place is listed in all cells that it can be reached from.
    ``where`` is a further condition on ``a`` and ``b``.
    """
    return _met(seekers, places, within_m, on, where, cell_edge).select("a", "b")


def near_totals(
    seekers: DataFrame, places: DataFrame, within_m: float, on: list[str], *totals: Column,
    where: Column | None = None, cell_edge: float = CELL_EDGE,
) -> DataFrame:
    """Each distinct seeker that has a pair in ``near_pairs``, with aggregates over its pairs.

    A seeker's pairs all lie in its own cell, so they are added up in the task that finds them.
    """
    met = _met(seekers, places, within_m, on, where, cell_edge)
    return met.groupBy("a", *on, *_AXES).agg(*totals).drop(*on, *_AXES).select("a.*", "*").drop("a")


def near_repeats(clean: DataFrame, within_m: float = 300.0, within_s: int = 14 * 86_400) -> DataFrame:
    """For each dated incident on the map, how many others happened near it in the time before.

    ``earlier_incidents`` counts incidents at most ``within_m`` metres away
    that are at least one second and at most ``within_s`` seconds earlier;
    ``last_gap_seconds`` is the time since the latest of them, null if there
    are none.

    Time is cut into periods of ``within_s``.  A place and time looks among
    those of near positions in its period and the one before.  Positions with
    very many times in a period are counted by running sums instead.
    """
    timed = on_map(clean).select("id", "latitude", "longitude", event_seconds("date").alias("at")).where("at is not null")
    timed = stored(timed, "near-repeats")
    spot = ["latitude", "longitude", "period"]
    period = F.floor(F.col("at") / within_s).alias("period")
    seen = timed.groupBy("latitude", "longitude", period, "at").agg(F.count("*").alias("n"))
    busy = stored(seen.groupBy(*spot).agg(F.count("*").alias("times")).where(F.col("times") > BUSY).select(*spot), "busy-places")
    any_busy = not busy.isEmpty()

    others = seen.join(busy, spot, "left_anti") if any_busy else seen
    gap = F.col("a.at") - F.col("b.at")
    counted = near_totals(
        seen.drop("n"), _heard(others), within_m, ["period"],
        F.sum("b.n").alias("earlier_incidents"), F.max("b.at").alias("latest"), where=gap.between(1, within_s),
    ).select("latitude", "longitude", "at", "earlier_incidents", "latest")
    if any_busy:
        counted = counted.union(_near_busy(seen, busy, within_m, within_s)).groupBy("latitude", "longitude", "at").agg(
            F.sum("earlier_incidents").alias("earlier_incidents"), F.max("latest").alias("latest")
        )
    found = timed.join(counted, ["latitude", "longitude", "at"], "left")
    return found.select("id", F.coalesce("earlier_incidents", F.lit(0)).alias("earlier_incidents"), (F.col("at") - F.col("latest")).alias("last_gap_seconds"))


def _heard(places: DataFrame) -> DataFrame:
    """Places listed in their own period and the next, where they may still count."""
    return places.withColumns({"own": F.col("period"), "period": F.explode(F.array("period", F.col("period") + 1))})


def _near_busy(seen: DataFrame, busy: DataFrame, within_m: float, within_s: int) -> DataFrame:
    """(latitude, longitude, at, earlier_incidents, latest) of the places and times near ``busy`` positions, which alone count.

    A position takes up each time of a busy one as a rise one second after it
    and a fall when it is too old.  The running sum at its own time is its
    count, so the times of two busy positions are never paired.
    """
    spot = ["latitude", "longitude", "period"]
    pairs = near_pairs(seen.select(*spot).distinct(), _heard(busy), within_m, ["period"]).select(
        *[F.col(f"a.{c}").alias(f"to_{c}") for c in spot],
        F.col("b.latitude").alias("latitude"), F.col("b.longitude").alias("longitude"), F.col("b.own").alias("period"),
    )
    pairs = stored(pairs, "near-busy-places")
    rise = F.struct((F.col("at") + 1).alias("time"), F.col("n").alias("change"), F.col("at").alias("latest"))
    fall = F.struct((F.col("at") + within_s + 1).alias("time"), (-F.col("n")).alias("change"), F.lit(None).cast("bigint").alias("latest"))
    changes = pairs.join(seen, spot).select(*[F.col(f"to_{c}").alias(c) for c in spot], F.explode(F.array(rise, fall)).alias("c"))
    asking = seen.join(pairs.select(*[F.col(f"to_{c}").alias(c) for c in spot]).distinct(), spot, "left_semi")
    asked = asking.select(*spot, F.col("at").alias("time"), F.lit(0).cast("bigint").alias("change"), F.lit(None).cast("bigint").alias("latest"), F.lit(True).alias("asked"))
    upto = Window.partitionBy(*spot).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.select(*spot, "c.*", F.lit(False).alias("asked")).union(asked)
        .withColumns({"earlier_incidents": F.sum("change").over(upto), "latest": F.max("latest").over(upto)})
        .where("asked and earlier_incidents > 0")
        .select("latitude", "longitude", F.col("time").alias("at"), "earlier_incidents", "latest")
    )


def hot_spots(clean: DataFrame, within_m: float = 100.0, crowd: int = 3) -> DataFrame:
    """Places of any shape where the incidents of one recorded year lie close together.

    An incident is crowded if at least ``crowd`` incidents, itself included,
    lie at most ``within_m`` metres away.  Crowded incidents linked by a chain
    of near crowded ones form one hot spot, named by the least of their ids.
    ``crimes_count`` counts the incidents near any of them, so one at the edge
    may count for two; the position is the mean of the crowded ones.

    Space is cut into blocks so small that all incidents in one are near one
    another.  A block with ``crowd`` of them is crowded throughout, so only
    the few incidents of other blocks are compared with those around them,
    and links are looked for between blocks.
    """
    spots = on_map(clean).groupBy("year", "latitude", "longitude").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    # The number is fixed by the stored table, so every later step sees the same one.
    spots = stored(spots.withColumn("spot", F.monotonically_increasing_id()), "spots")
    edge = _chord(within_m) / math.sqrt(3) * (1 - 1e-9)
    span = F.coalesce(F.col("year").cast("bigint"), F.lit(2**40)).alias("span")
    block = Window.partitionBy("span", *[F.floor((x + 1) / edge) for x in _axes().values()])
    spots = stored(
        spots.select("*", span).withColumns({"block": F.min("spot").over(block), "size": F.sum("n").over(block)}), "blocks"
    )
    place = ["spot", "span", "latitude", "longitude"]
    thin = spots.where(F.col("size") < crowd).select(*place, "n")
    near = near_totals(thin, spots.select(*place, "n"), within_m, ["span"], F.sum("b.n").alias("near"))
    near = stored(near, "thin-blocks")
    crowded = stored(
        spots.join(near.where(F.col("near") >= crowd).select("spot"), "spot", "left_semi").unionByName(spots.where(F.col("size") >= crowd)),
        "crowded",
    )
    member = crowded.join(_linked_blocks(crowded.select(*place, "block"), within_m), "block")
    member = stored(member, "hot-spots")

    def mean(c: str) -> Column:
        return (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)

    named = member.groupBy("component").agg(
        F.first("year").alias("year"), F.min("id").alias("hot_spot"), F.sum("n").alias("inside"), mean("latitude"), mean("longitude")
    )
    # An incident that is not crowded has fewer than ``crowd`` near it, so these pairs are few.
    lone = near.where(F.col("near") < crowd).drop("near")
    beside = near_pairs(lone, member.select(*place, "component"), within_m, ["span"]).select("a.spot", "a.n", "b.component").distinct()
    beside = beside.groupBy("component").agg(F.sum("n").alias("beside"))
    count = (F.col("inside") + F.coalesce("beside", F.lit(0))).alias("crimes_count")
    return named.join(beside, "component", "left").select("year", "hot_spot", count, "latitude", "longitude")


def _linked_blocks(crowded: DataFrame, within_m: float) -> DataFrame:
    """(block, component) for the blocks of ``crowded`` spots, linked where any two of their spots are near.

    One spot of each block links most of them.  All spots are compared only
    in blocks that may still touch one of another component.
    """
    one = F.min(F.struct("spot", "span", "latitude", "longitude")).alias("one")
    blocks = stored(crowded.groupBy("block").agg(one).select("block", "one.*"), "block-spots")
    a, b = F.col("a.block").alias("a"), F.col("b.block").alias("b")
    first = connected_components(near_pairs(blocks, blocks, within_m, ["span"], F.col("a.block") < F.col("b.block")).select(a, b))
    parts = blocks.join(first.withColumnRenamed("node", "block"), "block", "left").withColumn("component", F.coalesce("component", "block"))
    parts = stored(parts, "block-parts")
    other = F.col("a.component") != F.col("b.component")
    # Two blocks with near spots have any of their spots at most three times as far apart.
    open_ = near_totals(parts, parts, 3.001 * within_m, ["span"], F.count("*").alias("others"), where=other).select("block", "component")
    rest = stored(crowded.join(open_, "block"), "open-blocks")
    rest = rest.select("component", "span", "latitude", "longitude")
    met = near_totals(
        rest, rest, within_m, ["span"], F.collect_set("b.component").alias("met"), where=other,
    )
    joined = connected_components(met.select(F.col("component").alias("a"), F.explode("met").alias("b")))
    whole = parts.select("block", "component").join(joined.toDF("component", "whole"), "component", "left")
    return whole.select("block", F.coalesce("whole", "component").alias("component"))
