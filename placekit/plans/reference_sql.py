"""Independent SQL statements of what several jobs compute.

They are written for DuckDB over the same Parquet tables, registered as views
under their table names (poi_raw, request_log, ...), and serve as a second,
separately written statement of each job's result: the tests run both and
compare. Vocabulary lists are rendered from placekit.functions.rules so both
sides use the same rule data.
"""

from __future__ import annotations

from ..functions.rules import (
    CATEGORY_COLUMNS, CORPORATE_MARKERS, CUISINE_REGIONS, INNER_SUBURB_CITIES, LOCAL_MARKERS,
    METRO_CORE_CITIES, NATIONAL_CHAINS,
)
from ..schemas import SLOTS


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _contains_any(expr: str, needles) -> str:
    return "(" + " OR ".join(f"contains({expr}, {_q(n)})" for n in needles) + ")"


_NULLABLE = SLOTS + ("cuisine", "house_number", "street", "city", "postcode", "state", "phone",
                     "website", "opening_hours", "wheelchair", "fee")


def _base_select() -> str:
    cols = []
    for c in ("poi_id", "latitude", "longitude", "name", "category", *SLOTS, "cuisine",
              "house_number", "street", "city", "postcode", "state", "phone", "website",
              "opening_hours", "wheelchair", "fee"):
        if c in ("name", "category"):
            cols.append(f"trim({c}, ' ') AS {c}")
        elif c == "state":
            cols.append("upper(nullif(trim(state, ' '), '')) AS state")
        elif c in _NULLABLE:
            cols.append(f"nullif(trim({c}, ' '), '') AS {c}")
        else:
            cols.append(c)
    return "SELECT " + ", ".join(cols) + " FROM poi_raw"


def _ethnicity() -> str:
    slots = "[" + ", ".join(f"lower({s})" for s in SLOTS) + "]"
    branches = " ".join(
        f"WHEN list_has_any({slots}, [{', '.join(_q(t) for t in terms)}]) THEN {_q(label)}"
        for label, terms in CUISINE_REGIONS)
    return f"CASE {branches} ELSE NULL END"


PROCESSED_SQL = f"""
WITH base AS ({_base_select()}),
address AS (
  SELECT *,
    CASE WHEN house_number IS NOT NULL AND street IS NOT NULL AND city IS NOT NULL
              AND postcode IS NOT NULL THEN 'Full'
         WHEN city IS NOT NULL OR street IS NOT NULL THEN 'Partial'
         ELSE 'None' END AS address_completeness
  FROM base),
address2 AS (
  SELECT *,
    CASE WHEN address_completeness = 'None' THEN NULL
         ELSE trim(coalesce(house_number, '') || ' ' || coalesce(street, '') || ' ' ||
                   coalesce(city, '') || ' ' || coalesce(state, '') || ' ' ||
                   coalesce(postcode, ''), ' ') END AS full_address
  FROM address),
enriched AS (
  SELECT *,
    CASE WHEN upper(wheelchair) = 'YES' THEN 'Y' ELSE 'N' END AS is_wheelchair_accessible,
    CASE WHEN phone IS NOT NULL THEN 'Y' ELSE 'N' END AS has_phone,
    CASE WHEN website IS NOT NULL THEN 'Y' ELSE 'N' END AS has_website,
    CASE WHEN opening_hours IS NOT NULL THEN 'Y' ELSE 'N' END AS has_hours,
    CASE WHEN fee = 'yes' THEN 'Y' ELSE 'N' END AS has_fee,
    CAST((phone IS NOT NULL)::INT + (website IS NOT NULL)::INT
         + (opening_hours IS NOT NULL)::INT + (address_completeness = 'Full')::INT
         + (sub_category_2 IS NOT NULL)::INT AS INTEGER) AS data_quality_score,
    CAST({' + '.join(f'({s} IS NOT NULL)::INT' for s in SLOTS)} AS INTEGER) AS category_depth
  FROM address2),
hours AS (
  SELECT *,
    CASE WHEN opening_hours IS NULL THEN 'Unknown'
         WHEN contains(upper(opening_hours), '24/7')
              OR contains(upper(opening_hours), '0:00-24:00') THEN '24/7'
         WHEN contains(upper(opening_hours), 'MO') AND contains(upper(opening_hours), 'SA')
              AND NOT contains(upper(opening_hours), 'SU') THEN 'Mon-Sat'
         WHEN contains(upper(opening_hours), 'MO') AND contains(upper(opening_hours), 'FR')
              AND NOT contains(upper(opening_hours), 'SA')
              AND NOT contains(upper(opening_hours), 'SU') THEN 'Weekdays Only'
         WHEN contains(upper(opening_hours), 'SA') OR contains(upper(opening_hours), 'SU')
              THEN 'Includes Weekends'
         ELSE 'Other Schedule' END AS hours_category,
    CASE WHEN {_contains_any('opening_hours', ('01:00', '02:00', '03:00', '24:00'))}
         THEN 'Y' ELSE 'N' END AS is_late_night
  FROM enriched),
final AS (
  SELECT *,
    CASE WHEN city IN {_in_list(METRO_CORE_CITIES)} THEN 'Metro Core'
         WHEN city IN {_in_list(INNER_SUBURB_CITIES)} THEN 'Inner Suburb'
         WHEN city IS NOT NULL THEN 'Outer Suburb'
         ELSE 'Unknown' END AS city_tier,
    CASE WHEN latitude >= 44.98 AND longitude < -93.27 THEN 'Northwest'
         WHEN latitude >= 44.98 AND longitude >= -93.27 THEN 'Northeast'
         WHEN latitude < 44.98 AND longitude < -93.27 THEN 'Southwest'
         ELSE 'Southeast' END AS geo_quadrant
  FROM hours),
names AS (
  SELECT *,
    CASE WHEN {_contains_any('upper(name)', CORPORATE_MARKERS)} THEN 'Corporate'
         WHEN {_contains_any('upper(name)', NATIONAL_CHAINS)} THEN 'National Chain'
         WHEN {_contains_any('upper(name)', LOCAL_MARKERS)} THEN 'Local Brand'
         ELSE 'Independent' END AS business_type,
    CASE WHEN regexp_matches(name, '[0-9]') THEN 'Y' ELSE 'N' END AS name_has_number,
    CASE WHEN length(name) <= 10 THEN 'Short' WHEN length(name) <= 25 THEN 'Medium'
         ELSE 'Long' END AS name_length_bucket
  FROM final),
processed AS (SELECT *, {_ethnicity()} AS ethnicity_reference FROM names)
"""


def _avg2(s: str, n: str) -> str:
    """Mean rounded half up to two decimals, in integer arithmetic."""
    return f"CAST(((200 * ({s}) + ({n})) // (2 * ({n}))) AS DOUBLE) / 100"


PROCESSED_ROWS_SQL = PROCESSED_SQL + "SELECT * FROM processed"

POSTCODE_CATEGORIES_SQL = PROCESSED_SQL + """
SELECT category, count(*) AS total_pois FROM processed WHERE postcode = '55105'
GROUP BY category"""

FOOD_DIVERSITY_SQL = PROCESSED_SQL + f"""
SELECT coalesce(ethnicity_reference, 'No Ethnicity Tag') AS ethnicity_reference,
       count(*) AS total_venues,
       {_avg2('sum(data_quality_score)', 'count(*)')} AS avg_data_quality_score
FROM processed
WHERE city IN ('Saint Paul', 'St. Paul') AND category IN ('Food & Drink', 'Grocery & Food')
GROUP BY 1"""

CITY_QUALITY_SQL = PROCESSED_SQL + f"""
SELECT city, count(*) AS total_pois,
       {_avg2('sum(data_quality_score)', 'count(*)')} AS avg_data_quality_score,
       min(data_quality_score) AS min_data_quality_score,
       max(data_quality_score) AS max_data_quality_score,
       {_avg2('sum(category_depth)', 'count(*)')} AS avg_category_depth
FROM processed WHERE city IS NOT NULL GROUP BY city
ORDER BY total_pois DESC, city ASC LIMIT 10"""

CITY_CATEGORY_PIVOT_SQL = PROCESSED_SQL + """
SELECT city, count(*) AS total_pois, """ + ", ".join(
    f"count(*) FILTER (WHERE category = {_q(label)}) AS {col}"
    for label, col in CATEGORY_COLUMNS) + """
FROM processed WHERE city IS NOT NULL GROUP BY city"""

CATEGORY_COUNTS_SQL = PROCESSED_SQL + """
SELECT category, count(*) AS total_pois FROM processed GROUP BY category"""

CATEGORY_TIER_DENSITY_SQL = PROCESSED_SQL + """
SELECT category, city_tier, count(*) AS total_pois FROM processed
WHERE city_tier <> 'Unknown' GROUP BY category, city_tier"""

QUALITY_DISTRIBUTION_SQL = PROCESSED_SQL + """
SELECT data_quality_score, count(*) AS total_pois FROM processed GROUP BY 1"""

DASHBOARD_SCORECARDS_SQL = PROCESSED_SQL + f"""
SELECT count(*) AS total_pois, count(DISTINCT city) AS total_cities,
       count(*) FILTER (WHERE category = 'Food & Drink') AS total_food,
       {_avg2('sum(data_quality_score)', 'count(*)')} AS avg_quality,
       CAST((2 * sum(data_quality_score) + count(*)) // (2 * count(*)) AS BIGINT)
         AS avg_quality_shown
FROM processed"""

LABEL_BREAKDOWNS_SQL = PROCESSED_SQL + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {v} AS value, count(*) AS cnt FROM processed GROUP BY 2 """
    for c, v in (
        ("category", "category"), ("address_completeness", "address_completeness"),
        ("hours_category", "hours_category"), ("is_late_night", "is_late_night"),
        ("city_tier", "city_tier"), ("geo_quadrant", "geo_quadrant"),
        ("business_type", "business_type"),
        ("ethnicity_reference", "coalesce(ethnicity_reference, 'No Ethnicity Tag')")))

SERVING_POIS_SQL = PROCESSED_SQL + """
SELECT poi_id, name, category, sub_category_1, sub_category_2, ethnicity_reference,
       business_type, full_address, city, postcode, phone, website, hours_category,
       opening_hours, is_late_night, is_wheelchair_accessible, data_quality_score, city_tier,
       geo_quadrant, latitude, longitude
FROM processed WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

_HAVERSINE = """2 * 6371 * asin(sqrt(least(1.0,
    pow(sin(radians(p.latitude - {lat}) / 2), 2)
    + cos(radians({lat})) * cos(radians(p.latitude))
      * pow(sin(radians(p.longitude - {lon}) / 2), 2))))"""

NEARBY_POIS_SQL = PROCESSED_SQL + """,
serving AS (SELECT * FROM processed WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
cand AS (
  SELECT p.*, """ + _HAVERSINE.format(lat="44.9778", lon="-93.2650") + """ AS d
  FROM serving p WHERE p.latitude <> 0 AND p.longitude <> 0)
SELECT CAST(row_number() OVER (ORDER BY round(d, 2), data_quality_score DESC, poi_id NULLS LAST,
                               name NULLS LAST, category NULLS LAST, sub_category_1 NULLS LAST,
                               sub_category_2 NULLS LAST, ethnicity_reference NULLS LAST,
                               business_type NULLS LAST, full_address NULLS LAST, city NULLS LAST,
                               postcode NULLS LAST, phone NULLS LAST, website NULLS LAST,
                               hours_category NULLS LAST, opening_hours NULLS LAST,
                               is_late_night NULLS LAST, is_wheelchair_accessible NULLS LAST,
                               city_tier NULLS LAST, geo_quadrant NULLS LAST, latitude NULLS LAST,
                               longitude NULLS LAST) AS INTEGER) AS rank,
       poi_id, name, category, sub_category_1, sub_category_2, ethnicity_reference,
       business_type, full_address, city, postcode, phone, website, hours_category,
       opening_hours, is_late_night, is_wheelchair_accessible, data_quality_score, city_tier,
       geo_quadrant, latitude, longitude, round(d, 2) AS distance_km
FROM cand WHERE d <= 100
QUALIFY rank <= 1000"""

ELEMENT_CENTERS_SQL = """
SELECT type, id, (min(lat) + max(lat)) / 2 AS center_lat, (min(lon) + max(lon)) / 2 AS center_lon
FROM outline_points GROUP BY type, id"""

RAW_CITIES_COVERED_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT city) AS total_cities FROM poi_raw"""

SEARCH_NAMES_SQL = """
SELECT * FROM poi_raw WHERE regexp_matches(name, 'lu''s|lu sandwich', 'i')"""
