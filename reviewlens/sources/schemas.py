"""Declared schemas of the raw and derived tables.

Readers bind JSON and Parquet by field name, so a schema here is also a
projection: undeclared fields are ignored and missing ones read as null.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STRINGS = ArrayType(StringType())

# The eleven compliment counters of a reviewer profile, in table order.
COMPLIMENT_COLUMNS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)

# The three vote counters a reviewer receives.
VOTE_COLUMNS = ("useful", "funny", "cool")

BUSINESS = _struct(
    ("business_id", StringType()),
    ("name", StringType()),
    ("neighborhood", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("stars", DoubleType()),
    ("review_count", IntegerType()),
    ("is_open", IntegerType()),
    ("attributes", StringType()),
    ("categories", STRINGS),
    ("hours", StringType()),
)

USERS = _struct(
    ("user_id", StringType()),
    ("name", StringType()),
    ("review_count", IntegerType()),
    ("member_since", StringType()),
    ("friends", STRINGS),
    ("useful", IntegerType()),
    ("funny", IntegerType()),
    ("cool", IntegerType()),
    ("fans", IntegerType()),
    ("elite", STRINGS),
    ("average_stars", DoubleType()),
    *[(name, IntegerType()) for name in COMPLIMENT_COLUMNS],
)

REVIEW = _struct(
    ("review_id", StringType()),
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("stars", IntegerType()),
    ("date", DateType()),
    ("text", StringType()),
    ("useful", IntegerType()),
    ("funny", IntegerType()),
    ("cool", IntegerType()),
)

BUSINESS_URLS = _struct(("business_id", StringType()), ("url", StringType()))

REC_REQUESTS = _struct(
    ("request_id", StringType()),
    ("user_id", StringType()),
    ("segment", StringType()),
    ("n", IntegerType()),
    ("requested_at", TimestampType()),
)

DASHBOARD_FILTERS = _struct(
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("star_filter", ArrayType(IntegerType())),
    ("category_filter", STRINGS),
    ("created_at", TimestampType()),
)

STOP_WORDS = _struct(("word", StringType()))

# Headerless dictionary files bind by position.
BUSINESS_IDS = _struct(("business_id", StringType()), ("bid", LongType()))
USER_IDS = _struct(("user_id", StringType()), ("uid", LongType()))

# Rating triples consumed by ALS.
RATINGS = _struct(("user_id", LongType()), ("item_id", LongType()), ("rate", IntegerType()))

RAW_TABLES = {
    "business": BUSINESS,
    "users": USERS,
    "review": REVIEW,
    "business_urls": BUSINESS_URLS,
    "rec_requests": REC_REQUESTS,
    "dashboard_filters": DASHBOARD_FILTERS,
    "stop_words": STOP_WORDS,
}

# The city review fact as stages write and read it.
REVIEW_FACT = _struct(
    ("business_id", LongType()),
    ("business_sid", StringType()),
    ("business_name", StringType()),
    ("business_latitude", DoubleType()),
    ("business_longitude", DoubleType()),
    ("business_category", StringType()),
    ("business_is_open", IntegerType()),
    ("user_rate_stars", IntegerType()),
    ("review_date", DateType()),
    ("user_id", LongType()),
    ("user_sid", StringType()),
    ("user_name", StringType()),
)

# The string-keyed city review table with address and primary category.
WIDE_FACT = _struct(
    ("business_id", StringType()),
    ("business_name", StringType()),
    ("business_neighborhood", StringType()),
    ("business_address", StringType()),
    ("business_city", StringType()),
    ("business_state", StringType()),
    ("business_postal_code", StringType()),
    ("business_latitude", DoubleType()),
    ("business_longitude", DoubleType()),
    ("business_category", StringType()),
    ("user_rate_stars", IntegerType()),
    ("user_id", StringType()),
)

# City businesses with their dense id, as the server reads them.
CITY_BUSINESSES = StructType([StructField("id", LongType(), True)] + list(BUSINESS.fields))
