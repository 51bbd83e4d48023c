"""Ready-made jobs over a folder of stored tables.

Every function here takes (spark, folder), where folder holds the Parquet
tables (poi_raw.parquet, request_log.parquet, ...), and returns the job's
result as a lazy DataFrame. They are the entry points a scheduler or a
notebook calls; the operators they compose live in placekit.operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curate, duplicates, grounding, prepare, profile, reports, spatial, visits
from ..operators.nearest import index_places, nearest_lists, nearest_places
from ..operators.requests import NEARBY, RECOMMEND, latest_histories, parse_requests
from ..schemas import PROCESSED_COLUMNS
from ..session import parquet_store, work_folder
from ..sources import csv_files, raw_load
from ..sources.tables import read_table
from . import jobs, layers


# ---------------------------------------------------------------------------
# Curated layers

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "poi_raw")


def base_layer(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_base(_raw(spark, folder))


def address_layer(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_address(base_layer(spark, folder))


def enriched_layer(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_enriched(address_layer(spark, folder))


def hours_layer(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_hours(enriched_layer(spark, folder))


def final_layer(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_final(hours_layer(spark, folder))


def names_layer(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_names(final_layer(spark, folder))


def processed_layer(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curate_processed(names_layer(spark, folder))


def curated_view(spark: SparkSession, folder: str) -> DataFrame:
    return curate.curated_view(final_layer(spark, folder))


# ---------------------------------------------------------------------------
# Reports

def postcode_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.postcode_categories(processed_layer(spark, folder))


def food_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.food_diversity(processed_layer(spark, folder))


def city_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_quality(processed_layer(spark, folder))


def city_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_category_pivot(processed_layer(spark, folder))


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_summary(city_category_pivot(spark, folder))


def label_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.label_breakdowns(processed_layer(spark, folder))


def food_culture_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.food_culture_totals(food_diversity(spark, folder))


def top_food_cities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_food_cities(city_category_pivot(spark, folder))


def category_tier_density(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_tier_density(processed_layer(spark, folder))


def dashboard_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_scorecards(processed_layer(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_counts(processed_layer(spark, folder))


def quality_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quality_distribution(processed_layer(spark, folder))


def city_tier_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_tier_quality(processed_layer(spark, folder))


def late_night_venues(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_night_venues(final_layer(spark, folder))


def cuisine_venues(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cuisine_venues(processed_layer(spark, folder))


def city_pois(spark: SparkSession, folder: str, city: str = "Minneapolis",
              category: str = "ALL") -> DataFrame:
    """The city table function, called through SQL with bound arguments."""
    curate.register_city_function(processed_layer(spark, folder))
    return spark.sql("SELECT * FROM city_pois(:city, :category)",
                     args={"city": city, "category": category})


def city_listing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_listing(processed_layer(spark, folder))


# ---------------------------------------------------------------------------
# Search

def serving_pois(spark: SparkSession, folder: str, category: str = "ALL") -> DataFrame:
    return spatial.serving_pois(processed_layer(spark, folder), category)


def poi_distances(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.poi_distances(serving_pois(spark, folder))


def nearby_pois(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.nearby_pois(serving_pois(spark, folder))


def typed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return parse_requests(read_table(spark, folder, "request_log"))


def _search_requests(spark: SparkSession, folder: str, radius_km: float | None = None):
    return spatial.with_search_radius(typed_requests(spark, folder), radius_km)


def _pairs(spark: SparkSession, folder: str, radius_km: float | None = None,
           endpoint: str | None = None, columns=spatial.RANK_COLUMNS) -> DataFrame:
    reqs = _search_requests(spark, folder, radius_km)
    if endpoint is not None:
        reqs = reqs.where(reqs.endpoint == endpoint)
    radii = [radius_km] if radius_km is not None else list(spatial.ENDPOINT_RADIUS_KM.values())
    cell = spatial.choose_cell_deg(min(radii))
    return spatial.radius_join(reqs, serving_pois(spark, folder), cell_deg=cell,
                               place_columns=columns)


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs(spark, folder).select("request_id", "poi_id", "distance_km")


def ranked_places(spark: SparkSession, folder: str, k: int = 1000,
                  endpoint: str | None = None, radius_km: float | None = None,
                  columns=spatial.RANK_COLUMNS) -> DataFrame:
    """Each request's ranked places, carrying the given serving columns."""
    reqs = _search_requests(spark, folder, radius_km)
    if endpoint is not None:
        reqs = reqs.where(F.col("endpoint") == endpoint)
    return nearest_places(reqs, serving_pois(spark, folder), k, columns)


def _listed_places(spark: SparkSession, folder: str, endpoint: str, columns=spatial.RANK_COLUMNS, request_columns=()) -> DataFrame:
    """The endpoint's requests, each with the list of its ranked places."""
    reqs = _search_requests(spark, folder).where(F.col("endpoint") == endpoint)
    return nearest_lists(reqs, index_places(serving_pois(spark, folder), columns), place_columns=columns,
                         request_columns=request_columns)


def nearest_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_places(spark, folder).select(*spatial.NEAREST_COLUMNS)


def nearby_responses(spark: SparkSession, folder: str) -> DataFrame:
    return grounding.nearby_responses(_listed_places(spark, folder, NEARBY, ("poi_id",)))


def widening_radius_topk(spark: SparkSession, folder: str, k: int = 20,
                         radius_km: float = 100.0) -> DataFrame:
    """The k nearest places of every request; radius_km bounds the search of recommendation requests."""
    reqs = spatial.with_search_radius(typed_requests(spark, folder),
                                      radii={**spatial.ENDPOINT_RADIUS_KM, RECOMMEND: radius_km})
    return nearest_places(reqs, serving_pois(spark, folder), k).select(*spatial.NEAREST_COLUMNS)


def next_visit_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Which category of place tends to follow which on visitors' latest routes."""
    requests = parse_requests(read_table(spark, folder, "tour_requests"))
    latest = parquet_store(spark, "latest-requests")(visits.latest_requests(requests))
    places = index_places(serving_pois(spark, folder))
    return visits.next_visit_patterns(visits.session_routes(latest, places))


def merge_duplicate_places(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.merge_duplicate_places(serving_pois(spark, folder))


def request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Request bodies the service could not accept, with the reason."""
    from ..operators.requests import rejected_requests
    return rejected_requests(read_table(spark, folder, "request_log"))


def latest_session_histories(spark: SparkSession, folder: str) -> DataFrame:
    return latest_histories(typed_requests(spark, folder))



# ---------------------------------------------------------------------------
# Preparation from map elements and themed extracts

def element_centers(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.element_centers(read_table(spark, folder, "outline_points"))


def extract_theme_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.extract_themes(read_table(spark, folder, "osm_elements"),
                                  read_table(spark, folder, "outline_points"))


def write_theme_extracts(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "theme-extracts")
    return csv_files.write_extracts(extract_theme_rows(spark, folder), out)


def _stored_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored extract lines, with their file and line positions."""
    return read_table(spark, folder, "theme_extracts").withColumnsRenamed(
        {"file_rank": "source_rank", "row_no": "line_no"})


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.merge_extracts(_stored_extracts(spark, folder))


def merge_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder).withColumnsRenamed(
        {"source_rank": "file_rank", "line_no": "row_no"})


def drop_unnamed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.drop_unnamed(_merged(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.cleaning_audit(_merged(spark, folder))


def classify_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.classify_rows(drop_unnamed_rows(spark, folder))


def expand_cuisine_slots(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.expand_cuisines(classify_extract_rows(spark, folder))


def expansion_audit(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.expansion_audit(classify_extract_rows(spark, folder))


# ---------------------------------------------------------------------------
# Recommendation and grounding

def recommend_requests(spark: SparkSession, folder: str) -> DataFrame:
    return typed_requests(spark, folder).where(F.col("endpoint") == RECOMMEND)


def _ranked_with_mentions(spark: SparkSession, folder: str, mentions: DataFrame | None = None) -> DataFrame:
    """The requests whose reply mentions any place, each with the lists of its ranked places and of these mentions.

    The mentions travel with their request, so the many places need not be shuffled to meet them.
    """
    listed = grounding.list_mentions(extract_mentions(spark, folder) if mentions is None else mentions)
    reqs = spatial.with_search_radius(recommend_requests(spark, folder)).join(listed.hint("merge"), "request_id")
    return nearest_lists(reqs, index_places(serving_pois(spark, folder)), place_columns=("poi_id", "name"),
                         request_columns=("mentions",))


def _contexts(spark: SparkSession, folder: str, request_columns=()) -> DataFrame:
    return grounding.build_contexts(_listed_places(spark, folder, RECOMMEND, grounding.CONTEXT_COLUMNS, request_columns))


def build_contexts(spark: SparkSession, folder: str) -> DataFrame:
    return _contexts(spark, folder).where("context is not null")


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return grounding.build_prompts(_contexts(spark, folder, grounding.PROMPT_COLUMNS))


def recommendation_prompts(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "recommendation")
    return jobs.recommendation_prompts(spark, read_table(spark, folder, "request_log"),
                                       processed_layer(spark, folder), out)


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return grounding.extract_mentions(read_table(spark, folder, "llm_replies"))


def resolve_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return grounding.resolve_mentions(None, _ranked_with_mentions(spark, folder))


def audit_replies(spark: SparkSession, folder: str) -> DataFrame:
    """How well every model reply keeps to the places it was given."""
    mentions = parquet_store(spark, "mentions")(extract_mentions(spark, folder))
    return grounding.audit_replies(read_table(spark, folder, "llm_replies"), mentions,
                                   grounding.resolve_mentions(None, _ranked_with_mentions(spark, folder, mentions)))


def number_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    # A numbered place has the name of a mention, so the other ranked places are not needed twice.
    named = parquet_store(spark, "named-places")(grounding.same_names(_ranked_with_mentions(spark, folder)))
    return grounding.number_recommendations(grounding.resolve_mentions(None, named), named)


def ground_replies(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "grounding")
    return jobs.ground_replies(spark, read_table(spark, folder, "llm_replies"),
                               lambda mentions: _ranked_with_mentions(spark, folder, mentions), out)


def match_routes(spark: SparkSession, folder: str) -> DataFrame:
    return grounding.match_routes(_listed_places(spark, folder, RECOMMEND, ("poi_id", "name"), ("history",)))


def mentioned_pois(spark: SparkSession, folder: str) -> DataFrame:
    return grounding.mentioned_pois(None, _ranked_with_mentions(spark, folder))


def lookup_names(spark: SparkSession, folder: str) -> DataFrame:
    return grounding.lookup_names(None, _ranked_with_mentions(spark, folder))


def label_locations(spark: SparkSession, folder: str) -> DataFrame:
    return grounding.label_locations(read_table(spark, folder, "geocode_responses"))


# ---------------------------------------------------------------------------
# Loading and exporting files

def load_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    target = work_folder(spark, "raw-load")
    return raw_load.load_raw_files(spark, read_table(spark, folder, "raw_poi_lines"), target)


def raw_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    target = work_folder(spark, "raw-load")
    raw_load.load_raw_files(spark, read_table(spark, folder, "raw_poi_lines"), target)
    return raw_load.committed(spark, target, "rejects")


def export_processed_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "processed-csv")
    csv_files.export_csv(processed_layer(spark, folder), out, PROCESSED_COLUMNS)
    return csv_files.read_text_csv(spark, out, PROCESSED_COLUMNS)


# ---------------------------------------------------------------------------
# Profiles and checks

def stage_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every preparation and curation stage; each source table is read once."""
    prepared = profile.stage_shapes(("merged", _merged(spark, folder).drop("source_rank", "line_no")), [
        ("named", prepare.drop_unnamed), ("classified", prepare.classify_rows), ("expanded", prepare.expand_cuisines)])
    # The view's columns come through NAMES and PROCESSED unchanged, so it can be counted last.
    curated = profile.stage_shapes(("raw", _raw(spark, folder)), [*layers.CURATED, ("view", curate.curated_view)])
    return prepared.unionByName(curated)


def raw_cities_covered(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cities_covered(_raw(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_columns(_raw(spark, folder))


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    parts = [profile.profile_columns_approx(read_table(spark, folder, t))
             .select(F.lit(t).alias("table_name"), "*")
             for t in ("poi_raw", "outline_points")]
    return parts[0].unionByName(parts[1])


def _numeric_tables(spark: SparkSession, folder: str) -> dict:
    return {"poi_raw": _raw(spark, folder).select("latitude", "longitude"),
            "outline_points": read_table(spark, folder, "outline_points").select("lat", "lon")}


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(_numeric_tables(spark, folder))


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(_numeric_tables(spark, folder), approx=True)


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_values(_raw(spark, folder))


def search_names(spark: SparkSession, folder: str, pattern: str = "lu's|lu sandwich"):
    return profile.search_names(_raw(spark, folder), pattern)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview(_raw(spark, folder))


def category_path_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_path_preview(_raw(spark, folder))


# ---------------------------------------------------------------------------
# Layers in the catalog

def _new_database(spark: SparkSession, prefix: str) -> str:
    """A new database for one run, with its tables under the shared working folder."""
    root = work_folder(spark, "warehouse")
    database = f"{prefix}_{root.rsplit('-', 1)[-1]}"
    layers.create_schemas(spark, root, (database,))
    return database


def _store_curated(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return layers.store_curated(_raw(spark, folder), _new_database(spark, "cur_poi"), name)


def store_base(spark: SparkSession, folder: str) -> DataFrame:
    return _store_curated(spark, folder, "base")


def store_address(spark: SparkSession, folder: str) -> DataFrame:
    return _store_curated(spark, folder, "address")


def store_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _store_curated(spark, folder, "enriched")


def store_hours(spark: SparkSession, folder: str) -> DataFrame:
    return _store_curated(spark, folder, "hours")


def store_final(spark: SparkSession, folder: str) -> DataFrame:
    return _store_curated(spark, folder, "final")


def store_names(spark: SparkSession, folder: str) -> DataFrame:
    return _store_curated(spark, folder, "names")


def store_processed(spark: SparkSession, folder: str) -> DataFrame:
    return _store_curated(spark, folder, "processed")


def publish_curated_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stores FINAL and publishes the curated view over it."""
    database = _new_database(spark, "cur_poi")
    layers.store_curated(_raw(spark, folder), database, "final")
    return layers.publish_view(spark, database)


def _store_aggregate(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return layers.store_aggregate(processed_layer(spark, folder), _new_database(spark, "agg_poi"), name)


def store_postcode_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _store_aggregate(spark, folder, "postcode_categories")


def store_food_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return _store_aggregate(spark, folder, "food_diversity")


def store_city_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _store_aggregate(spark, folder, "city_quality")


def store_city_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return _store_aggregate(spark, folder, "city_category_pivot")


def store_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _store_aggregate(spark, folder, "city_summary")


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "warehouse")
    return layers.publish_layers(_raw(spark, folder), root)


def build_places_from_map(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "warehouse")
    run = root.rsplit("-", 1)[-1]
    return layers.build_places_from_map(read_table(spark, folder, "osm_elements"), read_table(spark, folder, "outline_points"),
                                        root, f"raw_poi_{run}", f"cur_poi_{run}", f"agg_poi_{run}")


def build_aggregation_layer(spark: SparkSession, folder: str) -> DataFrame:
    return layers.build_aggregation_layer(processed_layer(spark, folder), _new_database(spark, "agg_poi"))


# ---------------------------------------------------------------------------
# Streams

def nearby_responses_stream(spark: SparkSession, folder: str) -> DataFrame:
    from ..sources.tables import table_path
    from ..streaming import requests_stream as rs
    work = work_folder(spark, "nearby-stream")
    rs.run_nearby_stream(spark, table_path(folder, "request_log") + "*",
                         serving_pois(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return rs.read_batches(spark, f"{work}/out", rs.NEARBY_SCHEMA)


def latest_histories_stream(spark: SparkSession, folder: str) -> DataFrame:
    from ..sources.tables import table_path
    from ..streaming import requests_stream as rs
    work = work_folder(spark, "history-stream")
    rs.run_history_stream(spark, table_path(folder, "request_log") + "*", f"{work}/out",
                          f"{work}/checkpoint")
    return rs.current_histories(spark, f"{work}/out")


def session_routes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every session's current route, a row per stop, kept up to date from the stream of tour requests."""
    from ..sources.tables import table_path
    from ..streaming import requests_stream as rs
    work = work_folder(spark, "routes-stream")
    rs.run_routes_stream(spark, table_path(folder, "tour_requests") + "*", index_places(serving_pois(spark, folder)),
                         f"{work}/out", f"{work}/checkpoint")
    return visits.route_stops(rs.current_routes(spark, f"{work}/out")).select(
        "session_id", "stop", "visit", "request_id", "rank", "poi_id", "latitude", "longitude")
