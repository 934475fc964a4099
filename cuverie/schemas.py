"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
FLAG = BooleanType()
INSTANT = TimestampType()
BYTES = BinaryType()

# Maximum length, in characters, of a column value in the bottle tables.
MAX_CHARS = 400


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def texts(names: str) -> StructType:
    """Build a schema of string fields from whitespace-separated names."""
    return record(**dict.fromkeys(names.split(), TEXT))


# Bottle attributes. apogee and garde describe the drinking window, and alcool is the alcohol content.
BOTTLE_SCHEMA = texts(
    "website_id name vintage winery country region appellation soil color bottle_size grape viticulture "
    "apogee garde alcool price ranking image url website"
)
BOTTLE_FIELDS = tuple(BOTTLE_SCHEMA.names)

# The raw and cleaned tables share this 21-column schema.
RAW_BOTTLES_SCHEMA = record(record(id=LONG), BOTTLE_SCHEMA)

# Legacy schema of the raw table, with French column names and four critic scores.
LEGACY_BOTTLES_SCHEMA = texts(
    "name pays domaine producteur appellation millesime color cepage degre_alcool viticulture apogee price "
    "classement note_wa note_wd note_ws note_jmq website url"
)

# A vintage from the rating service. grade is the average rating, and score is the number of ratings.
RED_WINES_SCHEMA = record(
    texts("title grade score country img_url"),
    record(img_content=BYTES),
    texts("winery region regional_styles food grapes acidity alcohol"),
)

VOCABULARY_SCHEMA = record(id=LONG, name=TEXT, code=TEXT, variants=TEXT, verified=FLAG)

_FETCH_SCHEMA = record(url=TEXT, fetched_at=INSTANT, http_status=INT)

TABLE_SCHEMAS = {
    "crawled_bottles": RAW_BOTTLES_SCHEMA,
    "early_bottles": LEGACY_BOTTLES_SCHEMA,
    "business_grape": VOCABULARY_SCHEMA,
    "listing_pages": record(
        record(capture_id=LONG, website=TEXT), _FETCH_SCHEMA, is_start=FLAG, html=TEXT
    ),
    "product_pages": record(
        record(capture_id=LONG, website=TEXT), _FETCH_SCHEMA, html=TEXT
    ),
    "grape_pages": record(record(capture_id=LONG), _FETCH_SCHEMA, html=TEXT),
    "explore_responses": record(
        record(response_id=LONG, search_key=TEXT, page_no=INT), _FETCH_SCHEMA, body=TEXT
    ),
    "vintage_details": record(record(fetch_id=LONG), _FETCH_SCHEMA, body=TEXT),
    "label_images": record(
        fetch_id=LONG, url=TEXT, fetched_at=INSTANT, image_bytes=BYTES
    ),
    "rating_pages": record(
        fetch_id=LONG,
        vintage_ref=TEXT,
        vintage_year=TEXT,
        page_no=INT,
        fetched_at=INSTANT,
        reviews=ArrayType(record(rating=DOUBLE, note=TEXT, created_at=INSTANT)),
    ),
    "app_reviews": record(
        app_id=LONG,
        app_name=TEXT,
        title=TEXT,
        review=TEXT,
        developer_response=record(body=TEXT),
        rating=INT,
        posted_at=INSTANT,
    ),
    "proxy_lists": record(list_id=LONG, fetched_at=INSTANT, csv_text=TEXT),
    "pages": record(page_id=LONG, url=TEXT, html=TEXT),
}
