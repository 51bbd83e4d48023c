"""Curation layers: from the raw POI table to the 40-column processed table.

Each layer adds columns to the one before and keeps every row, so the whole
chain is a single narrow projection that Catalyst fuses into one
whole-stage-codegen span over the raw scan: no shuffle anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import (
    CORPORATE_MARKERS, CUISINE_REGIONS, LOCAL_MARKERS, NATIONAL_CHAINS, TWIN_CITIES, Region,
)
from ..functions.text import contains_any, space_trim
from ..schemas import (
    ADDRESS_COLUMNS, CITY_COLUMNS, ENRICHED_COLUMNS, FINAL_COLUMNS, HOURS_COLUMNS, NAMES_COLUMNS,
    PROCESSED_COLUMNS, RAW_COLUMNS, SLOTS, VIEW_COLUMNS,
)

# Text columns that become NULL when empty after trimming.
NULLABLE_TEXT = SLOTS + (
    "cuisine", "house_number", "street", "city", "postcode", "state", "phone", "website",
    "opening_hours", "wheelchair", "fee",
)


def _yn(cond: Column) -> Column:
    """'Y' when the condition holds, 'N' otherwise (NULL included)."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def clean_base(raw: DataFrame) -> DataFrame:
    """BASE layer: trim spaces, turn empty text into NULL, upper-case the state.

    Only U+0020 is trimmed. Name and category are trimmed but never nulled; the
    id and coordinates are untouched. Applying it twice changes nothing.
    """
    exprs = []
    for c in RAW_COLUMNS:
        if c in ("name", "category"):
            exprs.append(space_trim(c).alias(c))
        elif c in NULLABLE_TEXT:
            t = F.nullif(space_trim(c), F.lit(""))
            if c == "state":
                t = F.upper(t)
            exprs.append(t.alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs)


def grade_addresses(df: DataFrame) -> DataFrame:
    """address_completeness: Full, Partial (city or street) or the string None."""
    present = [F.col(c).isNotNull() for c in ("house_number", "street", "city", "postcode")]
    grade = (F.when(present[0] & present[1] & present[2] & present[3], F.lit("Full"))
             .when(F.col("city").isNotNull() | F.col("street").isNotNull(), F.lit("Partial"))
             .otherwise(F.lit("None")))
    return df.withColumn("address_completeness", grade)


def compose_addresses(df: DataFrame) -> DataFrame:
    """full_address: the five address parts joined by spaces, NULL for grade None.

    Missing inner parts leave a doubled space; only the ends are trimmed.
    """
    parts = [F.coalesce(F.col(c), F.lit(""))
             for c in ("house_number", "street", "city", "state", "postcode")]
    joined = F.trim(F.concat_ws(" ", *parts))
    return df.withColumn(
        "full_address", F.when(F.col("address_completeness") != "None", joined))


def add_flags(df: DataFrame) -> DataFrame:
    """Accessibility, contact and fee flags, each 'Y' or 'N'."""
    return df.withColumns({
        "is_wheelchair_accessible": _yn(F.upper("wheelchair") == "YES"),
        "has_phone": _yn(F.col("phone").isNotNull()),
        "has_website": _yn(F.col("website").isNotNull()),
        "has_hours": _yn(F.col("opening_hours").isNotNull()),
        "has_fee": _yn(F.col("fee") == "yes"),
    })


def score_quality(df: DataFrame) -> DataFrame:
    """data_quality_score, 0-5: phone, website, hours, Full address, slot 2."""
    points = [
        F.col("phone").isNotNull(), F.col("website").isNotNull(),
        F.col("opening_hours").isNotNull(), F.col("address_completeness") == "Full",
        F.col("sub_category_2").isNotNull(),
    ]
    total = sum((F.coalesce(p, F.lit(False)).cast("int") for p in points[1:]),
                F.coalesce(points[0], F.lit(False)).cast("int"))
    return df.withColumn("data_quality_score", total.cast("int"))


def category_depth(df: DataFrame) -> DataFrame:
    """category_depth: number of non-NULL sub-category slots (0-7)."""
    depth = sum((F.col(s).isNotNull().cast("int") for s in SLOTS[1:]),
                F.col(SLOTS[0]).isNotNull().cast("int"))
    return df.withColumn("category_depth", depth.cast("int"))


def classify_hours(df: DataFrame) -> DataFrame:
    """hours_category from substrings of the upper-cased opening hours."""
    h = F.upper("opening_hours")
    has = h.contains
    label = (F.when(F.col("opening_hours").isNull(), F.lit("Unknown"))
             .when(has("24/7") | has("0:00-24:00"), F.lit("24/7"))
             .when(has("MO") & has("SA") & ~has("SU"), F.lit("Mon-Sat"))
             .when(has("MO") & has("FR") & ~has("SA") & ~has("SU"), F.lit("Weekdays Only"))
             .when(has("SA") | has("SU"), F.lit("Includes Weekends"))
             .otherwise(F.lit("Other Schedule")))
    return df.withColumn("hours_category", label)


def flag_late_night(df: DataFrame) -> DataFrame:
    """is_late_night: 'Y' when the hours mention 01:00, 02:00, 03:00 or 24:00."""
    late = contains_any(F.col("opening_hours"), ("01:00", "02:00", "03:00", "24:00"))
    return df.withColumn("is_late_night", _yn(late))


def tier_cities(df: DataFrame, region: Region = TWIN_CITIES) -> DataFrame:
    """city_tier by exact city name: Metro Core, Inner Suburb, Outer Suburb, Unknown."""
    city = F.col("city")
    tier = (F.when(city.isin(*region.metro_core), F.lit("Metro Core"))
            .when(city.isin(*region.inner_suburbs), F.lit("Inner Suburb"))
            .when(city.isNotNull(), F.lit("Outer Suburb"))
            .otherwise(F.lit("Unknown")))
    return df.withColumn("city_tier", tier)


def assign_quadrants(df: DataFrame, region: Region = TWIN_CITIES) -> DataFrame:
    """geo_quadrant around the downtown point; lines go north or east, NULL Southeast."""
    lat, lon = F.col("latitude"), F.col("longitude")
    north = lat >= region.center_lat
    south = lat < region.center_lat
    west = lon < region.center_lon
    east = lon >= region.center_lon
    quad = (F.when(north & west, F.lit("Northwest"))
            .when(north & east, F.lit("Northeast"))
            .when(south & west, F.lit("Southwest"))
            .otherwise(F.lit("Southeast")))
    return df.withColumn("geo_quadrant", quad)


def classify_businesses(df: DataFrame) -> DataFrame:
    """business_type by substrings of the upper-cased name, ignoring word breaks."""
    n = F.upper("name")
    kind = (F.when(contains_any(n, CORPORATE_MARKERS), F.lit("Corporate"))
            .when(contains_any(n, NATIONAL_CHAINS), F.lit("National Chain"))
            .when(contains_any(n, LOCAL_MARKERS), F.lit("Local Brand"))
            .otherwise(F.lit("Independent")))
    return df.withColumn("business_type", kind)


def flag_numeric_names(df: DataFrame, whole_match: bool = False) -> DataFrame:
    """name_has_number: 'Y' when the name holds an ASCII digit.

    whole_match=True gives the stricter reading where the whole name must be a
    single digit.
    """
    pattern = "^[0-9]$" if whole_match else "[0-9]"
    return df.withColumn("name_has_number", _yn(F.col("name").rlike(pattern)))


def bucket_name_lengths(df: DataFrame) -> DataFrame:
    """name_length_bucket: Short (<= 10), Medium (<= 25), else Long (NULL too)."""
    n = F.length("name")
    bucket = (F.when(n <= 10, F.lit("Short")).when(n <= 25, F.lit("Medium"))
              .otherwise(F.lit("Long")))
    return df.withColumn("name_length_bucket", bucket)


def classify_cuisines(df: DataFrame) -> DataFrame:
    """ethnicity_reference: first region, in priority order, holding any lower-cased slot."""
    slots = F.array(*[F.lower(F.col(s)) for s in SLOTS])
    label = None
    for region, terms in CUISINE_REGIONS:
        hit = F.arrays_overlap(slots, F.array(*[F.lit(t) for t in terms]))
        label = (F.when(hit, F.lit(region)) if label is None
                 else label.when(hit, F.lit(region)))
    return df.withColumn("ethnicity_reference", label)


# ---------------------------------------------------------------------------
# Layers, each one step of the chain with its documented column list.

def curate_base(raw: DataFrame) -> DataFrame:
    return clean_base(raw.select(*RAW_COLUMNS))


def curate_address(base: DataFrame) -> DataFrame:
    return compose_addresses(grade_addresses(base)).select(*ADDRESS_COLUMNS)


def curate_enriched(address: DataFrame) -> DataFrame:
    return category_depth(score_quality(add_flags(address))).select(*ENRICHED_COLUMNS)


def curate_hours(enriched: DataFrame) -> DataFrame:
    return flag_late_night(classify_hours(enriched)).select(*HOURS_COLUMNS)


def curate_final(hours: DataFrame, region: Region = TWIN_CITIES) -> DataFrame:
    return assign_quadrants(tier_cities(hours, region), region).select(*FINAL_COLUMNS)


def curate_names(final: DataFrame, whole_match: bool = False) -> DataFrame:
    out = bucket_name_lengths(flag_numeric_names(classify_businesses(final), whole_match))
    return out.select(*NAMES_COLUMNS)


def curate_processed(names: DataFrame) -> DataFrame:
    return classify_cuisines(names).select(*PROCESSED_COLUMNS)


def curated_view(final: DataFrame) -> DataFrame:
    """The published 28-column view of the FINAL layer."""
    return final.select(*VIEW_COLUMNS)


def final_layer(raw: DataFrame, region: Region = TWIN_CITIES) -> DataFrame:
    """BASE through FINAL in one plan."""
    return curate_final(curate_hours(curate_enriched(curate_address(curate_base(raw)))), region)


def refresh_processed_from_final(final: DataFrame) -> DataFrame:
    """NAMES and PROCESSED rebuilt from a stored FINAL table."""
    return curate_processed(curate_names(final))


def process(raw: DataFrame, region: Region = TWIN_CITIES) -> DataFrame:
    """The full curation chain: raw rows in, 40-column PROCESSED rows out."""
    return refresh_processed_from_final(final_layer(raw, region))


def city_pois(processed: DataFrame, city: str | None, category: str | None = "ALL") -> DataFrame:
    """Places of one exact city and one category (or 'ALL'), 18 columns, no coordinates.

    A NULL city or category selects nothing. The values are compared as
    literals, never spliced into query text.
    """
    if city is None or category is None:
        return processed.select(*CITY_COLUMNS).where(F.lit(False))
    cond = F.col("city") == F.lit(city)
    if category != "ALL":
        cond = cond & (F.col("category") == F.lit(category))
    return processed.where(cond).select(*CITY_COLUMNS)


def register_city_function(processed: DataFrame, function_name: str = "city_pois",
                           view_name: str = "processed_places") -> None:
    """Makes city_pois callable from SQL as a table function.

    After this, `SELECT * FROM city_pois('Saint Paul', 'Food & Drink')` (the
    category defaults to 'ALL') returns the same rows as city_pois(). The
    arguments are bound as values, and a NULL argument selects nothing.
    """
    spark = processed.sparkSession
    processed.createOrReplaceTempView(view_name)
    types = dict(processed.select(*CITY_COLUMNS).dtypes)
    out = ", ".join(f"{c} {types[c].upper()}" for c in CITY_COLUMNS)
    cols = ", ".join(CITY_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}("
        f"input_city STRING, input_category STRING DEFAULT 'ALL') "
        f"RETURNS TABLE ({out}) "
        f"RETURN SELECT {cols} FROM {view_name} "
        f"WHERE city = input_city AND (input_category = 'ALL' OR category = input_category)")
