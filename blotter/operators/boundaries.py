"""Which boundary feature contains a position: a point-in-polygon join over an index of polygon edges.

A grid is laid over the features.  Each cell that a polygon reaches lists the
polygon: without edges where the whole cell lies inside, else with the edges
that a ray from the cell to the east can cross.  A position then looks up the
one row of its own cell and counts crossings only there.  Features may
overlap, have holes and consist of several polygons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import integer_or_null

#: Cells that a polygon of average extent covers.
CELLS_PER_POLYGON = 1024


def polygon_edges(features: DataFrame) -> DataFrame:
    """(feature_pos, polygon, x1, y1, x2, y2): every edge of every Polygon or MultiPolygon, in degrees.

    Other geometries, unreadable ones and positions without two numbers give no edges.
    """
    shape = F.from_json("geometry", "type string, coordinates string")
    ring, polygon = "array<array<double>>", "array<array<array<double>>>"
    polygons = F.when(shape["type"] == "MultiPolygon", F.from_json(shape["coordinates"], f"array<{polygon}>")).when(
        shape["type"] == "Polygon", F.array(F.from_json(shape["coordinates"], polygon))
    )
    rings = features.select("feature_pos", F.posexplode(polygons).alias("polygon", "rings")).select(
        "feature_pos", "polygon", F.explode(F.col("rings").cast(f"array<{ring}>")).alias("ring")
    )
    ends = F.arrays_zip(F.col("ring").alias("a"), F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))).alias("b"))
    edges = rings.select("feature_pos", "polygon", F.explode(ends).alias("e"))
    edges = edges.select(
        "feature_pos", "polygon", F.get("e.a", F.lit(0)).alias("x1"), F.get("e.a", F.lit(1)).alias("y1"),
        F.get("e.b", F.lit(0)).alias("x2"), F.get("e.b", F.lit(1)).alias("y2"),
    )
    return edges.dropna()


def _crossings(edges: Column, x: Column, y: Column) -> Column:
    """How many of ``edges`` a ray from (x, y) to the east crosses."""
    return F.size(F.filter(edges, lambda e: (
        (e["y1"] > y) != (e["y2"] > y)
    ) & (x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"])))


def _cell_size(edges: DataFrame) -> float:
    """Cell size in degrees at which a polygon of average extent covers about CELLS_PER_POLYGON cells."""
    low_x, high_x = F.min(F.least("x1", "x2")), F.max(F.greatest("x1", "x2"))
    low_y, high_y = F.min(F.least("y1", "y2")), F.max(F.greatest("y1", "y2"))
    extent = edges.groupBy("feature_pos", "polygon").agg(((high_x - low_x) * (high_y - low_y)).alias("area"))
    area = extent.agg(F.avg("area")).first()[0]
    return (area / CELLS_PER_POLYGON) ** 0.5 if area else 1.0


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / F.lit(size)).cast("bigint")


def edge_index(features: DataFrame) -> tuple[DataFrame, float]:
    """(cell_x, cell_y, found) for every cell that a feature reaches, and the cell size in degrees.

    ``found`` lists the polygons there by ``feature_pos``, with ``edges``
    null where the whole cell lies inside.
    """
    edges = polygon_edges(features)
    size = _cell_size(edges)
    low, high = _cell(F.least("y1", "y2"), size), _cell(F.greatest("y1", "y2"), size)
    in_row = (
        edges.select("*", F.explode(F.sequence(low, high)).alias("cell_y"))
        .groupBy("feature_pos", "polygon", "cell_y")
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(F.least("x1", "x2")).alias("low"), F.max(F.greatest("x1", "x2")).alias("high"),
        )
    )
    # One cell of margin on each side, so that rounding in a cell's borders loses no edge.
    west, east = (F.col("cell_x") - 1) * size, (F.col("cell_x") + 2) * size
    eastern = F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= west)
    touched = F.exists("edges", lambda e: (F.greatest(e["x1"], e["x2"]) >= west) & (F.least(e["x1"], e["x2"]) <= east))
    middle = [(F.col(c) + 0.5) * size for c in ("cell_x", "cell_y")]
    cells = (
        in_row.withColumn("cell_x", F.explode(F.sequence(_cell(F.col("low"), size), _cell(F.col("high"), size))))
        .withColumn("touched", touched)
        .where(F.col("touched") | (_crossings(F.col("edges"), *middle) % 2 == 1))
        .withColumn("edges", F.when(F.col("touched"), eastern))
    )
    listed = F.array_sort(F.collect_list(F.struct("feature_pos", "polygon", "edges")))
    return cells.groupBy("cell_x", "cell_y").agg(listed.alias("found")), size


def add_containing_feature(places: DataFrame, features: DataFrame, *, name: str = "feature_pos") -> DataFrame:
    """Add the lowest ``feature_pos`` among the features that contain a row's ``latitude`` and ``longitude``.

    NULL where a coordinate is missing or no feature contains the position.
    A polygon contains a position if a ray from there crosses its rings an odd
    number of times; edges are straight lines in degrees.
    """
    index, size = edge_index(features)
    x, y = F.col("longitude"), F.col("latitude")
    finite = ~F.isnan(x) & ~F.isnan(y) & (F.abs(x) <= 1e6) & (F.abs(y) <= 1e6)
    placed = places.withColumns({"_cell_x": F.when(finite, _cell(x, size)), "_cell_y": F.when(finite, _cell(y, size))})
    index = index.select(F.col("cell_x").alias("_cell_x"), F.col("cell_y").alias("_cell_y"), F.col("found").alias("_found"))
    inside = F.filter("_found", lambda p: p["edges"].isNull() | (_crossings(p["edges"], x, y) % 2 == 1))
    met = placed.join(index, ["_cell_x", "_cell_y"], "left")
    return met.select(*places.columns, F.get(inside, F.lit(0))["feature_pos"].alias(name))


def located_districts(clean: DataFrame, features: DataFrame) -> DataFrame:
    """id and recorded district of every clean incident beside the boundary feature, and its district, that contain it."""
    found = add_containing_feature(clean.select("id", "district", "latitude", "longitude"), features)
    numbers = features.select("feature_pos", integer_or_null(F.col("dist_num")).alias("located_district"))
    return found.join(numbers, "feature_pos", "left").select("id", "district", "feature_pos", "located_district")
