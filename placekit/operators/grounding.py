"""Grounding a language model in ranked places, and resolving its replies.

Everything after the range join is keyed by request_id, and each request's
ranked places are capped (k), so the per-request joins here are bounded by
k times the number of mentions or visits of that request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import NO_PLACES_REPLY
from ..functions.text import regex_escape, strip

MAX_MENTIONS = 20

# A numbered bold heading in either of the two forms a reply uses.
HEADING_PATTERN = r"(?mU)\*\*[0-9]+\.\s+(.*?)\*\*|^[0-9]+\.\s+\*\*(.*?)\*\*"
# A trailing parenthesis, cut from the first "(" that closes at the end.
SUFFIX_PATTERN = r"(?U)\s*\(.*?\)\s*$"
# A quoted distance after a name: "(0.9km away)", any case.
DISTANCE_SUFFIX = r"\s*\(([0-9.]+)km away\)"


def _with_places(requests: DataFrame, ranked: DataFrame | None, *columns: str) -> DataFrame:
    """Adds places, each request's ranked places in order; without ranked, requests have that list already."""
    if ranked is None:
        return requests
    lists = ranked.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", *columns))).alias("places"))
    return requests.join(lists, "request_id", "left")


def nearby_responses(requests: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Per request, its ranked place ids in rank order and their count.

    A request with no place in range gets an empty list and 0. ranked is left out if requests come with
    their places from nearest_lists; nothing is shuffled then.
    """
    ids = F.coalesce(F.transform("places", lambda p: p["poi_id"]), F.array().cast("array<string>"))
    return _with_places(requests, ranked, "poi_id").select(
        "request_id", F.size(ids).cast("int").alias("poi_count"), ids.alias("poi_ids"))


# Place columns a context line prints.
CONTEXT_COLUMNS = ("poi_id", "name", "data_quality_score", "category", "sub_category_1",
                   "ethnicity_reference", "opening_hours", "website", "city")


def _context_line(c=F.col) -> Column:
    def part(prefix: str, col: str) -> Column:
        v = c(col)
        return F.when(v.isNotNull() & (v != ""), F.concat(F.lit(prefix), v)).otherwise(F.lit(""))

    return F.concat(
        F.lit("- "), F.coalesce(c("name"), F.lit("None")),
        F.lit(" | "), c("distance_km").cast("string"), F.lit("km away | category: "),
        F.coalesce(c("category"), F.lit("None")),
        part(" / ", "sub_category_1"), part(" | ethnicity: ", "ethnicity_reference"),
        part(" | hours: ", "opening_hours"), part(" | website: ", "website"),
        part(" | city: ", "city"))


def build_contexts(ranked: DataFrame) -> DataFrame:
    """One text block per request: one line per ranked place, rank 1 first.

    ranked has a row per place, or one per request as nearest_lists gives it. The latter keeps its other columns,
    and a request without places has a NULL context.
    """
    if "places" in ranked.columns:
        context = F.array_join(F.transform("places", lambda p: _context_line(lambda c: p[c])), "\n")
        return ranked.select(*(c for c in ranked.columns if c != "places"), F.size("places").alias("poi_count"),
                             F.when(F.size("places") > 0, context).alias("context"))
    lines = ranked.select("request_id", "rank", _context_line().alias("line"))
    blocks = lines.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "line"))).alias("_l"))
    return blocks.select(
        "request_id", F.size("_l").cast("int").alias("poi_count"),
        F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("context"))


SYSTEM_PROMPT_SEARCH = (
    "You are a local guide. Recommend places only from the list you are given, "
    "as numbered bold headings like **1. Name** followed by the distance in "
    "parentheses, and never invent a place.")
SYSTEM_PROMPT_CHAT = (
    "You are a friendly local guide. Answer the question about the area briefly.")


# Request columns a prompt is made from.
PROMPT_COLUMNS = ("lat", "lon", "message", "history", "ethnicity", "search_mode")


def build_prompts(requests: DataFrame, contexts: DataFrame | None = None) -> DataFrame:
    """System and user prompt per recommendation request, or the fixed reply.

    Search mode lists the location, the visits so far, the cuisine preference
    (unless empty or 'Any'), the place list and the message; chat mode only
    the location and the message. Message, history and preference never
    change which places are listed. contexts is left out if requests have their
    context already.
    """
    j = requests if contexts is None else requests.join(contexts.select("request_id", "context"), "request_id", "left")
    search = F.col("search_mode")
    loc = F.concat(F.col("lat").cast("string"), F.lit(", "), F.col("lon").cast("string"))
    visits = F.when(F.size("history") > 0, F.concat(
        F.lit("Places visited so far: "), F.array_join("history", " → "), F.lit("\n")))
    pref = F.when((F.col("ethnicity") != "") & (F.col("ethnicity") != "Any"),
                  F.concat(F.lit("Preferred cuisine: "), F.col("ethnicity"), F.lit("\n")))
    search_prompt = F.concat(
        F.lit("Current location: "), loc, F.lit("\n"),
        F.coalesce(visits, F.lit("")), F.coalesce(pref, F.lit("")),
        F.lit("Nearby places:\n"), F.col("context"), F.lit("\n\n"),
        F.lit("Request: "), F.coalesce(F.col("message"), F.lit("")))
    chat_prompt = F.concat(F.lit("Current location: "), loc, F.lit("\n"),
                           F.lit("Question: "), F.coalesce(F.col("message"), F.lit("")))
    has_places = F.col("context").isNotNull()
    return j.select(
        "request_id",
        F.when(search, F.lit("search")).otherwise(F.lit("chat")).alias("mode"),
        F.when(~has_places, F.lit(NO_PLACES_REPLY)).alias("fallback_reply"),
        F.when(has_places, F.when(search, F.lit(SYSTEM_PROMPT_SEARCH))
               .otherwise(F.lit(SYSTEM_PROMPT_CHAT))).alias("system_prompt"),
        F.when(has_places, F.when(search, search_prompt).otherwise(chat_prompt))
        .alias("user_prompt"))


def extract_mentions(replies: DataFrame, n: int = MAX_MENTIONS) -> DataFrame:
    """Numbered bold headings of each reply, in order, with any quoted distance.

    Headings lose a trailing parenthesis and surrounding whitespace; blanks
    are dropped and the first n kept. quoted_km is the number in the first
    case-insensitive "name (N km away)" in the whole reply, NULL if none.
    """
    r = F.col("reply")
    g1 = F.regexp_extract_all(r, F.lit(HEADING_PATTERN), 1)
    g2 = F.regexp_extract_all(r, F.lit(HEADING_PATTERN), 2)
    heads = F.transform(F.arrays_zip(g1.alias("a"), g2.alias("b")),
                        lambda z: strip(F.regexp_replace(
                            F.when(z["a"] != "", z["a"]).otherwise(z["b"]), SUFFIX_PATTERN, "")))
    kept = F.slice(F.filter(heads, lambda h: h != ""), 1, n)
    m = (replies.dropDuplicates(["request_id"])
         .select("request_id", "reply", F.posexplode(kept).alias("pos", "mention")))
    pattern = F.concat(F.lit("(?iU)"), regex_escape(F.col("mention")), F.lit(DISTANCE_SUFFIX))
    quoted = F.call_function("regexp_extract", F.col("reply"), pattern, F.lit(1))
    return m.select("request_id", (F.col("pos") + 1).cast("int").alias("position"), "mention",
                    F.when(quoted != "", quoted).try_cast("double").alias("quoted_km"))


def name_key(c: Column) -> Column:
    """Matching key of a name: lower-case, trimmed, only [a-z0-9 ] kept.

    A name with no such character falls back to its lower-cased form.
    """
    low = F.lower(c)
    key = F.regexp_replace(strip(low), "[^a-z0-9 ]", "")
    return F.when(key != "", key).otherwise(low)


def first_mentions(mentions: DataFrame) -> DataFrame:
    """Per request and distinct mention text: its first position and quoted_km."""
    best = mentions.groupBy("request_id", "mention").agg(
        F.min_by(F.struct("position", "quoted_km"), F.col("position")).alias("_m"))
    return best.select("request_id", "mention", "_m.position", "_m.quoted_km")


def list_mentions(mentions: DataFrame) -> DataFrame:
    """One row per request: mentions, the list of its first_mentions, each also lower-cased and with its name key."""
    return first_mentions(mentions).groupBy("request_id").agg(F.collect_list(F.struct(
        "mention", "position", "quoted_km", F.lower("mention").alias("lm"),
        name_key(F.col("mention")).alias("key"))).alias("mentions"))


def _list_texts(mentions: DataFrame) -> DataFrame:
    """list_mentions with the texts only, for mentions that need no position or distance."""
    return mentions.select("request_id", "mention").distinct().groupBy("request_id").agg(
        F.collect_list(F.struct("mention", F.lower("mention").alias("lm"))).alias("mentions"))


def _with_mentions(ranked: DataFrame, mentions: DataFrame | None, listed=list_mentions) -> DataFrame:
    """Adds mentions, the listed mentions of a place's request; without mentions, ranked has that list already."""
    return ranked if mentions is None else ranked.join(listed(mentions), "request_id")


def _inline_fitting(listed: DataFrame, name: str, form, fits) -> DataFrame:
    """A row for each listed place whose form(its name), added as `name`, fits the mentions of its request.

    The lists are cut before, as every row takes a copy of the mentions along.
    """
    places = F.transform("places", lambda p: F.struct(
        *(p[c].alias(c) for c in ("rank", "poi_id", "name", "distance_km")), form(p["name"]).alias(name)))
    return listed.select("request_id", "mentions", F.inline(F.filter(places, lambda p: fits(p[name]))))


def same_names(ranked: DataFrame) -> DataFrame:
    """The ranked places whose name key is that of a mention, a row each.

    ranked has the list_mentions of each request, with a row per place or one per request as nearest_lists gives it.
    """
    def fits(key: Column) -> Column:
        return F.array_contains("mentions.key", key)

    if "places" in ranked.columns:
        return _inline_fitting(ranked, "name_key", name_key, fits).drop("name_key")
    return ranked.where(fits(name_key(F.col("name"))))


def resolve_mentions(mentions: DataFrame | None, ranked: DataFrame) -> DataFrame:
    """Each mentioned name matched to one of its request's ranked places.

    Candidates share the mention's name key. The quoted distance picks the
    closest candidate (0 is a distance), else the nearest; ties go to the
    lower rank. Mentions with no candidate drop. mentions is None if ranked has the
    list_mentions of each place's request; only matches are shuffled then.
    """
    j = (same_names(_with_mentions(ranked, mentions))
         .select("request_id", "rank", "poi_id", "name", "distance_km", F.inline("mentions"))
         .where(F.col("key") == name_key(F.col("name"))))
    gap = F.when(F.col("quoted_km").isNotNull(),
                 F.abs(F.col("distance_km") - F.col("quoted_km"))).otherwise(F.col("distance_km"))
    best = j.groupBy("request_id", "mention").agg(F.min_by(
        F.struct("position", "rank", "poi_id", "name", "distance_km"),
        F.struct(gap.alias("g"), F.col("rank").alias("r"))).alias("_b"))
    return best.select("request_id", "mention", "_b.position", "_b.rank", "_b.poi_id",
                       "_b.name", "_b.distance_km")


def audit_replies(replies: DataFrame, mentions: DataFrame, resolved: DataFrame) -> DataFrame:
    """How well each model reply keeps to the places it was given, one row per request_id.

    mentions are the distinct place names in the reply, matched those that resolve_mentions found among the
    request's places, unlisted the others. exact_names counts matched names written exactly as the place's;
    max_km_gap is the largest difference between a quoted distance and the real one, NULL if none is quoted.
    """
    found = resolved.select("request_id", "mention", F.col("name").alias("place"), F.col("distance_km").alias("km"))
    counts = first_mentions(mentions).join(found, ["request_id", "mention"], "left").groupBy("request_id").agg(
        F.count("*").alias("mentions"), F.count("km").alias("matched"),
        F.count_if(F.col("mention") == F.col("place")).alias("exact_names"),
        F.max(F.abs(F.col("quoted_km") - F.col("km"))).alias("max_km_gap"))

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("int").alias(name)

    return (replies.select("request_id").distinct().join(counts, "request_id", "left")
            .withColumn("unlisted", F.col("mentions") - F.col("matched"))
            .select("request_id", *map(number, ("mentions", "matched", "unlisted", "exact_names")), "max_km_gap"))


def number_recommendations(resolved: DataFrame, ranked: DataFrame) -> DataFrame:
    """Numbers the distinct matched (name, distance) pairs in reply order and
    marks every ranked place that carries a numbered pair."""
    pairs = resolved.groupBy("request_id", "name", "distance_km").agg(
        F.min("position").alias("first_pos"))
    w = Window.partitionBy("request_id").orderBy("first_pos")
    numbered = pairs.withColumn("number", F.row_number().over(w).cast("int"))
    marked = ranked.select("request_id", "rank", "poi_id", "name", "distance_km").join(
        numbered, ["request_id", "name", "distance_km"])
    return marked.select("request_id", "rank", "poi_id", "number")


def with_stops(requests: DataFrame, ranked: DataFrame | None = None, place_columns=("poi_id",)) -> DataFrame:
    """Replaces each request's history and places by its route: stops, a list of stop, visit, rank and the place_columns.

    A visit matches the best-ranked place whose name contains it, ignoring case. Unmatched visits drop; a route
    of fewer than two stops is empty. ranked is left out if requests come with their places from nearest_lists.
    """
    listed = _with_places(requests, ranked, *dict.fromkeys(["name", *place_columns]))

    def place(visit: Column) -> Column:
        return F.get(F.filter("places", lambda p: F.lower(p["name"]).contains(F.lower(visit))), F.lit(0))

    found = F.filter(F.transform("history", lambda v: F.struct(v.alias("visit"), place(v).alias("place"))),
                     lambda s: s["place"].isNotNull())
    # Exploded from a list of one, the matches are computed once, however often they are used below.
    rows = listed.select(*(c for c in requests.columns if c not in ("history", "places")), F.explode(F.array(found)).alias("found"))
    return rows.select(*(c for c in rows.columns if c != "found"), F.transform(
        F.filter("found", lambda _: F.size("found") >= 2), lambda s, i: F.struct(
            (i + 1).cast("int").alias("stop"), s["visit"].alias("visit"), s["place"]["rank"].alias("rank"),
            *(s["place"][c].alias(c) for c in place_columns))).alias("stops"))


def match_routes(requests: DataFrame, ranked: DataFrame | None = None, place_columns=("poi_id",)) -> DataFrame:
    """The routes of with_stops as one row per stop; requests without a route have none."""
    return with_stops(requests, ranked, place_columns).select("request_id", F.inline("stops"))


def _alike_names(ranked: DataFrame) -> DataFrame:
    """Ranked places whose name contains, or is contained in, a mention of their request, with the lower-cased name as lname."""
    def fits(lname: Column) -> Column:
        return F.exists("mentions", lambda m: lname.contains(m["lm"]) | m["lm"].contains(lname))

    if "places" in ranked.columns:
        return _inline_fitting(ranked, "lname", F.lower, fits)
    return ranked.withColumn("lname", F.lower("name")).where(fits(F.col("lname")))


def mentioned_pois(mentions: DataFrame | None, ranked: DataFrame) -> DataFrame:
    """Ranked places whose name contains, or is contained in, any mention.

    mentions is None if ranked has the list_mentions of each place's request; nothing is shuffled then.
    """
    return _alike_names(_with_mentions(ranked, mentions, _list_texts)).select("request_id", "rank", "poi_id")


def lookup_names(mentions: DataFrame | None, ranked: DataFrame) -> DataFrame:
    """The ranked place a clicked name refers to.

    Names compare lower-cased. An exact name wins; otherwise the name first
    seen in rank order that contains the text or is contained in it; an empty
    name is contained in every text. Among
    places sharing the chosen name, the highest rank number wins. mentions is None if ranked has
    the list_mentions of each place's request; only matches are shuffled then.
    """
    alike = (_alike_names(_with_mentions(ranked, mentions, _list_texts)).select("request_id", "rank", "poi_id", "lname", F.inline("mentions"))
             .where(F.col("lname").contains(F.col("lm")) | F.col("lm").contains(F.col("lname"))))
    names = alike.groupBy("request_id", "mention", "lm", "lname").agg(
        F.min("rank").alias("first_rank"), F.max_by(F.struct("rank", "poi_id"), F.col("rank")).alias("_last"))
    exact = (F.col("lname") != F.col("lm")).cast("int")
    best = names.groupBy("request_id", "mention").agg(
        F.min_by(F.col("_last"), F.struct(exact.alias("e"), F.col("first_rank").alias("f")))
        .alias("_b"))
    return best.select("request_id", "mention", "_b.rank", "_b.poi_id")


def label_locations(geocodes: DataFrame) -> DataFrame:
    """A short display label per stored reverse-geocoder response.

    First non-empty of city, town, suburb, county (else 'Unknown area'), then
    the state when present; responses without an address object show the
    coordinates to four decimals.
    """
    v = F.try_parse_json("response")
    addr = F.variant_get(F.col("_v"), "$.address", "variant")

    def text(field: str) -> Column:
        t = F.try_variant_get(addr, f"$.{field}", "string")
        kind = F.schema_of_variant(F.variant_get(addr, f"$.{field}", "variant"))
        return F.when((kind == "STRING") & (t != ""), t)

    has_addr = F.coalesce(F.schema_of_variant(addr).startswith("OBJECT"), F.lit(False)) & \
        F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    place = F.coalesce(text("city"), text("town"), text("suburb"), text("county"),
                       F.lit("Unknown area"))
    state = text("state")
    named = F.when(state.isNotNull(), F.concat(place, F.lit(", "), state)).otherwise(place)
    coords = F.format_string("%.4f, %.4f", F.col("lat"), F.col("lon"))
    return (geocodes.dropDuplicates(["lat", "lon", "response"]).withColumn("_v", v)
            .select("lat", "lon", "response",
                    F.when(has_addr, named).otherwise(coords).alias("label")))
