"""CSV, GeoJSON and versioned-table readers and writers, by round trip."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from blotter.operators.proximity import station_points
from blotter.schema import MESSAGE_SCHEMA, RAW_COLUMNS, SOURCE_NAMES, STATION_SOURCE_NAMES
from blotter.sources import files, versioned
from tests.helpers import raw_rows

# Made-up station file: one address holds a quoted line break, one location a quoted comma.
STATIONS_CSV = (
    ",".join(STATION_SOURCE_NAMES) + "\n"
    '1,Alpha,"1 Main St",Town,IL,1,w,p,f,t,1,2,41.0,-87.0,"(41.0, -87.0)"\n'
    'Headquarters,HQ,"9 Side St",Town,IL,1,w,,,,1,2,42.0,-87.0,"(42.0, -87.0)"\n'
    '12,Beta,"5 Long Rd\nRear Entrance",Town,IL,1,w,p,f,t,1,2,41.5,-87.5,"(41.5, -87.5)"\n'
)


@pytest.fixture()
def stations_file(scratch):
    path = f"{scratch}/stations.csv"
    with open(path, "w") as fh:
        fh.write(STATIONS_CSV)
    return path


def test_stations_multiline_keeps_all(spark, stations_file):
    st = files.read_stations_csv(spark, stations_file)
    pts = station_points(st).collect()
    assert sorted(r.district for r in pts) == ["1", "12", "Headquarters"]
    assert [r.address for r in st.collect() if r.district == "12"] == ["5 Long Rd\nRear Entrance"]


@pytest.mark.parametrize("columns", [None, ["latitude", "longitude"]])
def test_stations_by_line_lose_split_record(spark, stations_file, columns):
    st = files.read_stations_csv_by_line(spark, stations_file)
    pts = station_points(st)
    got = pts.select(*(columns or pts.columns)).collect()
    assert len(got) == 2
    assert sorted(r.latitude for r in got) == [41.0, 42.0]


def test_drop_multiline_records_matches_line_read(spark, stations_file):
    whole = files.read_stations_csv(spark, stations_file)
    kept = station_points(files.drop_multiline_records(whole)).collect()
    assert sorted(r.district for r in kept) == ["1", "Headquarters"]


def test_incident_csv_round_trip(spark, scratch):
    # Made-up incident rows with commas and quotes inside values.
    rows = [tuple(f"{c}-{i}" if c != "location" else f"({i}, -{i})" for c in RAW_COLUMNS) for i in range(3)]
    path = f"{scratch}/incidents.csv"
    with open(path, "w") as fh:
        fh.write(",".join(f'"{n}"' for n in SOURCE_NAMES) + "\n")
        for r in rows:
            fh.write(",".join(f'"{v}"' for v in r) + "\n")
    back = files.read_incidents_csv(spark, path)
    assert back.columns == RAW_COLUMNS
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_census_space_separated(spark, scratch):
    path = f"{scratch}/census.csv"
    with open(path, "w") as fh:
        fh.write('"Comunity_number" "Total population" "Age 0-2" "Age 3-4" "Age 5" "Age 6-12" "Hispanic" '
                 '"Non-Hispanic Black" "Non-Hispanic White" "Non-Hispanic Asian" "Other or multiple"\n')
        fh.write("1 3000 10 20 30 40 24% 10% 60% 5% 1%\n")
        fh.write("2 500 1 2 3 4 1% 2% 3% 4% 90%\n")
    census = files.read_census_csv(spark, path)
    rows = {r.community_number: r for r in census.collect()}
    assert rows[1].total_population == 3000 and rows[1].hispanic == "24%"
    assert rows[2].other_or_multiple == "90%"


def test_geojson_features_in_order(spark, scratch):
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"dist_num": "7", "dist_label": "7TH"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]}},
        {"type": "Feature", "properties": {"dist_num": "16", "dist_label": "16TH ANNEX"},
         "geometry": {"type": "MultiPolygon", "coordinates": []}},
    ]}
    path = f"{scratch}/districts.geojson"
    with open(path, "w") as fh:
        json.dump(fc, fh, indent=2)
    rows = files.read_district_geojson(spark, path).orderBy("feature_pos").collect()
    assert [(r.feature_pos, r.dist_num, r.dist_label) for r in rows] == [(0, "7", "7TH"), (1, "16", "16TH ANNEX")]
    assert json.loads(rows[0].geometry) == fc["features"][0]["geometry"]


def test_versioned_publish_replaces_without_deleting(spark, scratch):
    root = f"{scratch}/table"
    assert versioned.current_path(spark, root) is None
    first = versioned.publish(spark.range(3), root)
    second = versioned.publish(spark.range(5), root)
    assert versioned.read_current(spark, root).count() == 5
    assert spark.read.parquet(first).count() == 3 and second != first


def test_documents_collection(spark, scratch):
    report = spark.range(4).withColumn("crimes_count", F.col("id") * 2)
    files.write_documents(report, "count_by_x", root=scratch)
    files.write_documents(report.limit(2), "count_by_x", root=scratch)
    assert files.read_documents(spark, scratch, "count_by_x").count() == 2


def test_parts_keep_one_copy_per_part(spark, scratch):
    root = f"{scratch}/parts"
    versioned.append_part(spark.range(2), root, "0")
    versioned.append_part(spark.range(2), root, "0")
    versioned.append_part(spark.range(3), root, "1")
    assert versioned.read_parts(spark, root).count() == 5


def test_topic_file_stand_in_round_trip(spark, scratch):
    from blotter.operators.messages import decode_messages, encode_incidents
    from blotter.sources import topics
    from tests.helpers import raw_rows

    raw = raw_rows(spark, [{"id": "1", "district": "3.0"}, {"id": "2", "district": ""}])
    topics.publish(encode_incidents(raw), fmt="parquet", path=f"{scratch}/topic")
    backlog = topics.read_topic(spark, fmt="parquet", path=f"{scratch}/topic")
    assert backlog.columns == list(MESSAGE_SCHEMA.fieldNames())
    got = sorted((r.id, r.district) for r in decode_messages(backlog).collect())
    assert got == [("1", "3.0"), ("2", None)]
    stream = topics.read_topic_stream(spark, fmt="parquet", path=f"{scratch}/topic")
    assert stream.isStreaming


def test_clean_table_as_csv(spark, scratch):
    df = spark.createDataFrame([("a", 2020), ("b", None)], "id string, year int")
    path = files.publish_clean_csv(df, f"{scratch}/clean")
    back = versioned.read_current(spark, f"{scratch}/clean", fmt="csv", options={"header": "true"})
    assert sorted((r.id, r.year) for r in back.collect()) == [("a", 2020), ("b", None)] and path


def test_documents_through_a_connector_format(spark):
    # The built-in no-op sink stands in for a document-store connector.
    report = spark.range(3).withColumn("crimes_count", F.lit(1))
    assert files.write_documents(report, "count_by_year", fmt="noop", options={"database": "reports"}) == "count_by_year"


def test_failed_publish_leaves_previous_version(spark, scratch):
    root = f"{scratch}/table"
    versioned.publish(spark.range(3), root)

    # A made-up failure in the middle of writing the next version.
    @F.udf("long")
    def explode_on_seven(x):
        if x == 7:
            raise RuntimeError("simulated task failure")
        return x

    with pytest.raises(Exception):
        versioned.publish(spark.range(10).select(explode_on_seven("id").alias("id")), root)
    assert versioned.read_current(spark, root).count() == 3
    with pytest.raises(Exception):
        versioned.append_part(spark.range(10).select(explode_on_seven("id").alias("id")), f"{scratch}/parts", "0")
    versioned.append_part(spark.range(2), f"{scratch}/parts", "0")
    assert versioned.read_parts(spark, f"{scratch}/parts").count() == 2


def test_clean_table_reads_back_typed_when_every_year_is_null(spark, scratch):
    from blotter.plans import batch as batch_plans
    from blotter.schema import CLEAN_SCHEMA
    from tests.helpers import raw_rows

    folder = f"{scratch}/tables"
    rows = [{"id": "1", "beat": "1", "district": "1", "community_area": "1", "latitude": "41", "longitude": "-87",
             "year": None, "date": "2020-01-01 00:00:00"}]
    raw_rows(spark, rows).write.parquet(f"{folder}/incident_reports.parquet")
    out = batch_plans.clean_incidents(spark, folder, f"{scratch}/clean")
    assert out.schema == CLEAN_SCHEMA and out.first().year is None


def test_appended_csv_history_keeps_text(spark, scratch):
    """Made-up field texts that a careless CSV layout would split or change."""
    texts = ['a "quoted" part', "two\nlines", "back\\slash\\", ' padded, "', "ID", "Zoë", '\\"', None]
    raw = raw_rows(spark, [{"id": str(i), "description": t} for i, t in enumerate(texts)])
    for _ in range(2):
        files.append_incidents_csv(raw, f"{scratch}/history")
    back = files.read_incidents_csv(spark, f"{scratch}/history")
    assert sorted(map(str, back.collect())) == sorted(map(str, raw.collect() * 2))
