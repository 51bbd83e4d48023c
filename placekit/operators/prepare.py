"""Preparation: from map elements to the 23-column raw layer.

extract_themes selects elements by tag in one scan; merge_extracts keeps the
first row per element id (the only shuffle of the chain); the remaining steps
are narrow projections that fuse into one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_TAXONOMY, THEMES, TWIN_CITIES, Region, Taxonomy
from ..functions.text import blank_to_null, is_blank, strip, strip_or_null
from ..schemas import (
    CLASSIFIED_COLUMNS, EXTRACT_COLUMNS, EXTRACT_TAGS, NAMED_COLUMNS, RAW_COLUMNS, SLOTS,
)


def element_centers(vertices: DataFrame) -> DataFrame:
    """One point per way or relation: the middle of its outline's bounding box.

    min and max are combined inside every task before the shuffle, so an
    element with a tenth of all outline points ships one row per task.
    """
    return vertices.groupBy("type", "id").agg(
        ((F.min("lat") + F.max("lat")) / 2).alias("center_lat"),
        ((F.min("lon") + F.max("lon")) / 2).alias("center_lon"))


def _theme_hits(themes) -> F.Column:
    """Array of the names of the themes whose values occur in the element's tag."""
    hits = []
    for name, key, values in themes:
        tag = F.col("tags").getItem(key)
        cond = None
        for v in values:
            t = tag.contains(v)
            cond = t if cond is None else (cond | t)
        hits.append(F.when(cond, F.lit(name)))
    return F.array_compact(F.array(*hits))


def extract_themes(elements: DataFrame, vertices: DataFrame, themes=THEMES,
                   region: Region = TWIN_CITIES) -> DataFrame:
    """One extract row per element inside the region's box and matching theme.

    A node's point is its own; a way's or relation's is the centre of its
    outline. Themes match when any listed value occurs in the tag value
    (unanchored, case-sensitive). Repeated element rows count once.
    """
    def inside(lat, lon):
        return F.col(lat).between(region.south, region.north) & F.col(lon).between(region.west, region.east)

    # Nodes outside the box are dropped where they are read, before anything is shuffled.
    tagged = (elements.where((F.col("type") != "node") | inside("lat", "lon"))
              .withColumn("_themes", _theme_hits(themes)).where(F.size("_themes") > 0)
              .dropDuplicates(["type", "id"]))
    centers = element_centers(vertices.where(F.col("type") != "node"))
    placed = tagged.join(centers, ["type", "id"], "left")
    lat = F.when(F.col("type") == "node", F.col("lat")).otherwise(F.col("center_lat"))
    lon = F.when(F.col("type") == "node", F.col("lon")).otherwise(F.col("center_lon"))
    placed = placed.withColumn("osm_lat", lat).withColumn("osm_lon", lon).where(inside("osm_lat", "osm_lon"))
    tags = [F.col("tags").getItem(key).alias(col) for col, key in EXTRACT_TAGS]
    return placed.select(
        F.explode("_themes").alias("theme"), F.col("id").alias("osm_id"), "osm_lat", "osm_lon",
        F.col("type").alias("osm_type"), *tags)


def merge_extracts(extracts: DataFrame, order=("source_rank", "line_no")) -> DataFrame:
    """Concatenated extract rows, first row per osm_id by file order then line order.

    Expects the 24 extract columns plus the two ordering columns (file
    position, line position), which the result keeps. Rows with an empty id
    drop; every empty string becomes NULL. The type is not part of the key,
    so a node and a way sharing a number collide and only the first survives.
    min_by is combined inside every task before the shuffle, so an id
    repeated across a large share of the input still ships one row per task.
    """
    keyed = extracts.where(F.col("osm_id").isNotNull() & (F.col("osm_id") != ""))
    rest = [c for c in EXTRACT_COLUMNS if c != "osm_id"] + list(order)
    first = keyed.groupBy("osm_id").agg(
        F.min_by(F.struct(*rest), F.struct(*order)).alias("_f"))
    flat = first.select("osm_id", "_f.*")
    return flat.select(*[blank_to_null(c).alias(c) for c in EXTRACT_COLUMNS], *order)


def drop_unnamed(merged: DataFrame) -> DataFrame:
    """Drops rows whose name is NULL or whitespace only, and three unused columns."""
    return merged.where(~is_blank("name")).select(*NAMED_COLUMNS)


def cleaning_audit(merged: DataFrame) -> DataFrame:
    """Rows entering the unnamed-row filter, dropped for no name, and kept."""
    return merged.agg(F.count(F.lit(1)).alias("rows_in"),
                      F.count_if(is_blank("name")).alias("dropped_no_name")).select(
        "rows_in", "dropped_no_name", (F.col("rows_in") - F.col("dropped_no_name"))
        .alias("rows_out"))


def normalize_phones(c) -> F.Column:
    """Digits of any script; 11 starting with 1 drop it; 10 give +1-AAA-BBB-CCCC;
    anything else keeps the stripped original. Blank is NULL."""
    s = strip_or_null(c)
    digits = F.regexp_replace(s, r"(?U)\D", "")
    d10 = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)) \
        .otherwise(digits)
    formatted = F.concat(F.lit("+1-"), F.substring(d10, 1, 3), F.lit("-"), F.substring(d10, 4, 3),
                         F.lit("-"), F.substring(d10, 7, 4))
    return F.when(F.length(d10) == 10, formatted).otherwise(s)


def normalize_postcodes(c) -> F.Column:
    """Stripped text before the first '-'; blank is NULL."""
    return blank_to_null(F.substring_index(strip(c), "-", 1))


def normalize_states(c, region: Region = TWIN_CITIES) -> F.Column:
    """Stripped and upper-cased; blank, NULL and the state's long name give the default."""
    s = F.upper(strip(c))
    return (F.when(c.isNull() | (s == "") | s.isin(*region.state_aliases),
                   F.lit(region.default_state)).otherwise(s))


def _lookup(mapping: dict, key) -> F.Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def classify_rows(named: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY,
                  region: Region = TWIN_CITIES) -> DataFrame:
    """Normalizes contact fields and assigns the category and slots 1 and 2.

    The category comes from the first tag, in field order, whose stripped
    value the taxonomy maps; slots 1 and 2 are the first two non-blank
    stripped tag values, mapped or not, and when amenity is the only tag
    slot 2 is the first cuisine token.
    """
    fields = {"amenity": "amenity", "shop": "shop", "leisure": "leisure",
              "natural": "natural_tag", "tourism": "tourism"}
    stripped = {k: strip_or_null(F.col(c)) for k, c in fields.items()}
    category = F.coalesce(*[_lookup(m, stripped[k]) for k, m in taxonomy.in_order()],
                          F.lit("Other"))
    filled = F.array_compact(F.array(*stripped.values()))
    first_cuisine = strip_or_null(F.substring_index(strip(F.col("cuisine")), ";", 1))
    only_amenity = (F.size(filled) == 1) & stripped["amenity"].isNotNull()
    slot2 = F.when(only_amenity, first_cuisine).otherwise(F.get(filled, 1))
    return named.select(
        F.col("osm_id").alias("poi_id"),
        F.col("osm_lat").try_cast("double").alias("latitude"),
        F.col("osm_lon").try_cast("double").alias("longitude"),
        "name", category.alias("category"),
        F.get(filled, 0).alias("sub_category_1"), slot2.alias("sub_category_2"),
        "cuisine",
        F.col("addr_housenumber").alias("house_number"), F.col("addr_street").alias("street"),
        F.col("addr_city").alias("city"),
        normalize_postcodes(F.col("addr_postcode")).alias("postcode"),
        normalize_states(F.col("addr_state"), region).alias("state"),
        normalize_phones(F.col("phone")).alias("phone"),
        "website", "opening_hours", "wheelchair", "fee",
    ).select(*CLASSIFIED_COLUMNS)


def _expanded_slots(max_tokens: int = 5) -> F.Column:
    """The left-packed slot array cuisine expansion produces for a classified row."""
    s1 = strip_or_null(F.col("sub_category_1"))
    s2 = strip_or_null(F.col("sub_category_2"))
    s2 = F.when(s2 != s1, s2).when(s1.isNull(), s2)
    head = F.array(s1, s2)
    tokens = F.filter(F.transform(F.split(F.coalesce(F.col("cuisine"), F.lit("")), ";"),
                                  lambda t: strip(t)), lambda t: t != "")
    extra = F.slice(F.array_except(tokens, F.array_compact(head)), 1, max_tokens)
    return F.array_compact(F.concat(head, extra))


def expand_cuisines(classified: DataFrame, max_tokens: int = 5) -> DataFrame:
    """Spreads each cuisine list over sub-category slots 3 onward.

    Slot 2 clears when equal to slot 1. Stripped, non-blank cuisine tokens not
    already a slot value (case-sensitive) join in order, at most `max_tokens`
    of them, and the slots are then left-packed into seven columns.
    """
    out = classified.withColumn("_slots", _expanded_slots(max_tokens))
    cols = []
    for c in RAW_COLUMNS:
        if c in SLOTS:
            cols.append(F.get(F.col("_slots"), SLOTS.index(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def expansion_audit(classified: DataFrame, max_tokens: int = 5) -> DataFrame:
    """Five counters of how cuisine expansion changed the slots.

    Expansion keeps each row in place, so old and new slots are compared on
    the same row in one aggregation, without a join.
    """
    both = classified.select(strip_or_null(F.col("sub_category_2")).alias("old2"),
                             _expanded_slots(max_tokens).alias("p"))
    new = [F.get(F.col("p"), i) for i in range(7)]
    return both.agg(
        F.count_if(F.col("old2").isNotNull() & new[1].isNull()).alias("sub2_cleared"),
        F.count_if(F.col("old2").isNull() & new[1].isNotNull()).alias("pushed_up"),
        F.count_if(new[2].isNotNull()).alias("sub3_filled"),
        F.count_if(new[3].isNotNull()).alias("sub4_filled"),
        F.count_if(new[4].isNotNull() | new[5].isNotNull() | new[6].isNotNull())
        .alias("sub5_plus"))
