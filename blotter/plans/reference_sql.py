"""Building blocks of the reference SQL used to check the batch jobs.

The text is DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from blotter.schema import RAW_COLUMNS, SOURCE_NAMES

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def decimal_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def truncated_int_sql(c: str) -> str:
    return f"TRY_CAST(trunc({decimal_sql(c)}) AS INTEGER)"


def event_time_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DATE_SHAPE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def typed_sql(relation: str) -> str:
    """SELECT converting one-copy-per-id raw rows (blanks already NULL) to clean columns."""
    typed = []
    for c in RAW_COLUMNS:
        if c in ("beat", "district", "community_area"):
            typed.append(f"{truncated_int_sql(c)} AS {c}")
        elif c in ("latitude", "longitude"):
            typed.append(f"{decimal_sql(c)} AS {c}")
        elif c == "year":
            typed.append(
                "CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') "
                "THEN TRY_CAST(trim(year) AS INTEGER) END AS year"
            )
        else:
            typed.append(c)
    ts = event_time_sql("date")
    return f"""
SELECT {", ".join(typed)},
       CAST(month({ts}) AS INTEGER) AS month,
       CAST(day({ts}) AS INTEGER) AS day,
       CAST(hour({ts}) AS INTEGER) AS hour
FROM {relation}
"""


LOCATED = (
    "district IS NOT NULL AND beat IS NOT NULL AND latitude IS NOT NULL "
    "AND longitude IS NOT NULL AND community_area IS NOT NULL"
)


def clean_sql(raw_relation: str = "incident_reports") -> str:
    """SELECT producing the clean incident table from a raw relation."""
    blanks = ", ".join(f"NULLIF({c}, '') AS {c}" for c in RAW_COLUMNS)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_COLUMNS if c != "id")
    winners = f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS _rn
    FROM (SELECT {blanks} FROM {raw_relation})
    WHERE {LOCATED}
  ) WHERE _rn = 1
)"""
    return typed_sql(winners)


def decoded_messages_sql(relation: str = "incident_messages", keep: str = "") -> str:
    """SELECT decoding every decodable message into the 22 raw text fields."""
    fields = []
    for pos, (name, source) in enumerate(zip(RAW_COLUMNS, SOURCE_NAMES)):
        fields.append(
            f"NULLIF(CASE WHEN _jt = 'ARRAY' THEN json_extract_string(_txt, '$[{pos}]') "
            f"ELSE json_extract_string(_txt, '$.\"{source}\"') END, '') AS {name}"
        )
    lead = f"{keep}, " if keep else ""
    return f"""
SELECT {lead}{", ".join(fields)}
FROM (
  SELECT *, CASE WHEN json_valid(_txt) THEN json_type(_txt::JSON) END AS _jt
  FROM (SELECT *, try(decode(value)) AS _txt FROM {relation})
) WHERE _jt IN ('ARRAY', 'OBJECT')
"""


def quarantine_sql(relation: str = "incident_messages") -> str:
    return f"""
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null'
            WHEN _txt IS NULL OR NOT json_valid(_txt) THEN 'invalid'
            ELSE 'other' END AS reason,
       _txt AS value
FROM (SELECT *, try(decode(value)) AS _txt FROM {relation})
WHERE value IS NULL OR _txt IS NULL OR NOT json_valid(_txt) OR json_type(_txt::JSON) NOT IN ('ARRAY', 'OBJECT')
"""


def key_before_dot_sql(c: str) -> str:
    head = f"trim(split_part({c}, '.', 1))"
    return f"CASE WHEN regexp_full_match({head}, '[+-]?[0-9]+') THEN TRY_CAST({head} AS INTEGER) END"


def station_points_sql(relation: str = "police_stations") -> str:
    return f"""
SELECT district, lat AS latitude, lon AS longitude FROM (
  SELECT district, {decimal_sql("latitude")} AS lat, {decimal_sql("longitude")} AS lon FROM {relation}
) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle metres, evaluated in the same order as the Spark expression."""
    hd = f"sin((radians({lat2}) - radians({lat1})) / 2)"
    hl = f"sin((radians({lon2}) - radians({lon1})) / 2)"
    a = f"({hd} * {hd} + cos(radians({lat1})) * cos(radians({lat2})) * {hl} * {hl})"
    clamped = f"(CASE WHEN isnan({a}) THEN NULL WHEN {a} > 1.0 THEN 1.0 ELSE {a} END)"
    return f"({2 * 6371000.0} * asin(sqrt({clamped})))"


def band_sql(d: str) -> str:
    return (
        f"CASE WHEN {d} IS NULL OR isnan({d}) THEN NULL WHEN {d} <= 100 THEN '100' WHEN {d} <= 300 THEN '300' "
        f"WHEN {d} <= 600 THEN '600' WHEN {d} <= 900 THEN '900' WHEN {d} <= 1200 THEN '1200' "
        f"WHEN {d} <= 1500 THEN '1500' ELSE '>1500' END"
    )


def incident_distance_sql(clean_relation: str, stations_relation: str) -> str:
    """id and nearest-station distance for every clean incident."""
    return f"""
SELECT c.id, min({haversine_sql("c.latitude", "c.longitude", "s.latitude", "s.longitude")}) AS distance_m
FROM {clean_relation} c LEFT JOIN {stations_relation} s ON c.latitude IS NOT NULL AND c.longitude IS NOT NULL
GROUP BY c.id
"""
