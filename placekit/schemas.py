"""Column lists and declared schemas of every pipeline stage."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

SLOTS = tuple(f"sub_category_{i}" for i in range(1, 8))

# The raw layer, in load order.
RAW_COLUMNS = (
    "poi_id", "latitude", "longitude", "name", "category", *SLOTS, "cuisine", "house_number",
    "street", "city", "postcode", "state", "phone", "website", "opening_hours", "wheelchair", "fee",
)
RAW_NUMERIC = ("latitude", "longitude")

RAW_SCHEMA = StructType([
    StructField(c, DoubleType() if c in RAW_NUMERIC else StringType()) for c in RAW_COLUMNS
])

# Longest value, in characters, each raw text column accepts at load time.
RAW_MAX_LENGTH = {
    "poi_id": 20, "name": 500, "category": 100, **{s: 100 for s in SLOTS}, "cuisine": 500,
    "house_number": 50, "street": 500, "city": 100, "postcode": 10, "state": 50, "phone": 500,
    "website": 1000, "opening_hours": 500, "wheelchair": 10, "fee": 500,
}

ADDRESS_COLUMNS = RAW_COLUMNS + ("address_completeness", "full_address")
ENRICHED_COLUMNS = ADDRESS_COLUMNS + (
    "is_wheelchair_accessible", "has_phone", "has_website", "has_hours", "has_fee",
    "data_quality_score", "category_depth",
)
HOURS_COLUMNS = ENRICHED_COLUMNS + ("hours_category", "is_late_night")
FINAL_COLUMNS = HOURS_COLUMNS + ("city_tier", "geo_quadrant")
NAMES_COLUMNS = FINAL_COLUMNS + ("business_type", "name_has_number", "name_length_bucket")
PROCESSED_COLUMNS = NAMES_COLUMNS + ("ethnicity_reference",)

# The published curated view: FINAL without slots 4-7, house number, street,
# wheelchair and fee.
VIEW_COLUMNS = (
    "poi_id", "name", "category", "sub_category_1", "sub_category_2", "sub_category_3", "cuisine",
    "city", "postcode", "state", "phone", "website", "opening_hours", "latitude", "longitude",
    "address_completeness", "full_address", "is_wheelchair_accessible", "has_phone",
    "has_website", "has_hours", "has_fee", "data_quality_score", "category_depth",
    "hours_category", "is_late_night", "city_tier", "geo_quadrant",
)

# Columns of the city table function.
CITY_COLUMNS = (
    "poi_id", "name", "category", "sub_category_1", "sub_category_2", "ethnicity_reference",
    "business_type", "full_address", "city", "postcode", "phone", "website", "hours_category",
    "is_late_night", "is_wheelchair_accessible", "data_quality_score", "city_tier",
    "geo_quadrant",
)

# Columns the search service returns.
SERVING_COLUMNS = (
    "poi_id", "name", "category", "sub_category_1", "sub_category_2", "ethnicity_reference",
    "business_type", "full_address", "city", "postcode", "phone", "website", "hours_category",
    "opening_hours", "is_late_night", "is_wheelchair_accessible", "data_quality_score",
    "city_tier", "geo_quadrant", "latitude", "longitude",
)

# Themed extract files: the header as written, and the column names used inside
# DataFrames (the same fields, with '@' and ':' spelled out).
EXTRACT_HEADER = (
    "@id", "@lat", "@lon", "@type", "name", "amenity", "shop", "leisure", "natural", "waterway",
    "tourism", "cuisine", "brand", "operator", "addr:housenumber", "addr:street", "addr:city",
    "addr:postcode", "addr:state", "phone", "website", "opening_hours", "wheelchair", "fee",
)
EXTRACT_COLUMNS = (
    "osm_id", "osm_lat", "osm_lon", "osm_type", "name", "amenity", "shop", "leisure",
    "natural_tag", "waterway", "tourism", "cuisine", "brand", "operator", "addr_housenumber",
    "addr_street", "addr_city", "addr_postcode", "addr_state", "phone", "website",
    "opening_hours", "wheelchair", "fee",
)
EXTRACT_SCHEMA = StructType([StructField(c, StringType()) for c in EXTRACT_COLUMNS])
# The 20 tag columns of an extract row and the OSM tag key each comes from.
EXTRACT_TAGS = tuple(zip(EXTRACT_COLUMNS[4:], EXTRACT_HEADER[4:]))

NAMED_COLUMNS = tuple(c for c in EXTRACT_COLUMNS if c not in ("osm_type", "waterway", "operator"))

CLASSIFIED_COLUMNS = (
    "poi_id", "latitude", "longitude", "name", "category", "sub_category_1", "sub_category_2",
    "cuisine", "house_number", "street", "city", "postcode", "state", "phone", "website",
    "opening_hours", "wheelchair", "fee",
)
