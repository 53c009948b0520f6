"""Column layouts shared by every job.

The raw incident record has 22 text fields.  Their order is also the
position of each field inside a message payload, so it must not change.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source header names of the exported incident file, in file order.
SOURCE_NAMES = [
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year",
    "Updated On", "Latitude", "Longitude", "Location",
]

# Our snake_case names for the same fields, in the same order.
RAW_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
]

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])
SOURCE_SCHEMA = StructType([StructField(c, StringType(), True) for c in SOURCE_NAMES])

# Fields that must all be present for a copy to count as located.
LOCATION_FIELDS = ["district", "beat", "latitude", "longitude", "community_area"]

INT_CODE_FIELDS = ["beat", "district", "community_area"]
COORDINATE_FIELDS = ["latitude", "longitude"]

CLEAN_TYPES = {
    **{c: StringType() for c in RAW_COLUMNS},
    "beat": IntegerType(),
    "district": IntegerType(),
    "community_area": IntegerType(),
    "year": IntegerType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
}
DATE_PART_FIELDS = ["month", "day", "hour"]
CLEAN_COLUMNS = RAW_COLUMNS + DATE_PART_FIELDS
CLEAN_SCHEMA = StructType(
    [StructField(c, CLEAN_TYPES[c], True) for c in RAW_COLUMNS]
    + [StructField(c, IntegerType(), True) for c in DATE_PART_FIELDS]
)

# Columns of a message as a topic source delivers it.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

STATION_COLUMNS = [
    "district", "district_name", "address", "city", "state", "zip", "website",
    "phone", "fax", "tty", "x_coordinate", "y_coordinate", "latitude",
    "longitude", "location",
]
# Header names of the station CSV file, in file order.
STATION_SOURCE_NAMES = [
    "DISTRICT", "DISTRICT NAME", "ADDRESS", "CITY", "STATE", "ZIP", "WEBSITE",
    "PHONE", "FAX", "TTY", "X COORDINATE", "Y COORDINATE", "LATITUDE",
    "LONGITUDE", "LOCATION",
]

# Header names of the space-separated census file and our names for them.
CENSUS_SOURCE_NAMES = [
    "Comunity_number", "Total population", "Age 0-2", "Age 3-4", "Age 5",
    "Age 6-12", "Hispanic", "Non-Hispanic Black", "Non-Hispanic White",
    "Non-Hispanic Asian", "Other or multiple",
]
CENSUS_COLUMNS = [
    "community_number", "total_population", "age_0_2", "age_3_4", "age_5",
    "age_6_12", "hispanic", "non_hispanic_black", "non_hispanic_white",
    "non_hispanic_asian", "other_or_multiple",
]
CENSUS_SHARE_COLUMNS = [
    "hispanic", "non_hispanic_black", "non_hispanic_white", "non_hispanic_asian",
]
