"""Declared schemas of the review-site tables, in declaration order.

Readers bind stored data to these schemas: a column absent from a stored
file reads as null and extra stored columns are not returned.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Simple type names of the table definitions below.
_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "timestamp": TimestampType(),
    "array<string>": ArrayType(StringType()),
    "array<bigint>": ArrayType(LongType()),
    "array<float>": ArrayType(FloatType()),
}


def struct(definition: str) -> StructType:
    """A schema of nullable fields from ``"name type, name type, ..."``."""
    fields = []
    for part in definition.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)

# The business catalogue: sixteen fields.
BUSINESS = struct(
    "business_id string, name string, neighborhood string, address string, city string, "
    "state string, postal_code string, latitude double, longitude double, stars double, "
    "review_count bigint, is_open bigint, attributes array<string>, categories array<string>, "
    "hours array<string>, type string"
)

# Reviews: ten fields. Dates stay text as delivered.
REVIEW = struct(
    "review_id string, user_id string, business_id string, stars double, date string, "
    "text string, useful bigint, funny bigint, cool bigint, type string"
)

# Reviewer profiles: twenty-three fields.
USER = struct(
    "user_id string, name string, review_count bigint, member_since string, friends array<string>, "
    "useful bigint, funny bigint, cool bigint, fans bigint, elite array<bigint>, "
    "average_stars double, compliment_hot bigint, compliment_more bigint, "
    "compliment_profile bigint, compliment_cute bigint, compliment_list bigint, "
    "compliment_note bigint, compliment_plain bigint, compliment_cool bigint, "
    "compliment_funny bigint, compliment_writer bigint, compliment_photos bigint, type string"
)

# Tips: six fields.
TIP = struct(
    "text string, date string, likes int, business_id string, user_id string, type string"
)

# Check-ins: three fields; time holds 'Day-hour:count' entries.
CHECKIN = struct("time array<string>, business_id string, type string")

# A raw JSON-lines delivery of business records.
BUSINESS_LINES = struct("line_no bigint, line string")

# A raw JSON-lines feed of reviews arriving after the snapshot.
REVIEW_FEED = struct("feed_seq bigint, arrived_at timestamp, line string")

# Factor tables of a matrix-factorisation model.
FACTORS = struct("id int, features array<float>")

BUSINESS_COLUMNS = BUSINESS.fieldNames()
REVIEW_COLUMNS = REVIEW.fieldNames()
