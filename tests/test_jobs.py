"""The way from the map to stored tables, and the audit of model replies."""

from placekit.operators.grounding import audit_replies
from placekit.plans import layers
from placekit.session import work_folder
from placekit.sources.tables import read_table


def test_map_to_tables(spark):
    # Made-up map elements: one number for a node and a way, a repeated row, no name, a long value, one outside the area.
    inside = (44.9, -93.2)
    elements = [(1, "node", *inside, {"amenity": "cafe", "name": "Uno"}), (1, "node", *inside, {"amenity": "cafe", "name": "Uno"}),
                (1, "way", None, None, {"amenity": "bar", "name": "Way"}), (2, "way", None, None, {"shop": "books", "name": "Due"}),
                (3, "node", *inside, {"amenity": "pub", "name": " "}), (4, "node", 10.0, 10.0, {"amenity": "pub", "name": "Far"}),
                (5, "node", *inside, {"amenity": "pub", "name": "Long", "addr:postcode": "x" * 11}),
                (6, "node", *inside, {"leisure": "park", "amenity": "cafe", "name": "Both", "phone": ""})]
    outline = [(i, "way", n, 44.9 + n / 100, -93.2) for i in (1, 2) for n in (0, 2, 1)]
    one = spark.createDataFrame(elements, "id long, type string, lat double, lon double, tags map<string,string>")
    two = spark.createDataFrame(outline, "id long, type string, seq int, lat double, lon double")
    root, dbs = work_folder(spark, "test-map"), ("m_raw", "m_cur", "m_agg")
    first = [tuple(r) for r in layers.build_places_from_map(one, two, root, *dbs).orderBy("poi_id").collect()]
    again = layers.build_places_from_map(one, two, root, *dbs).orderBy("poi_id")
    assert [tuple(r) for r in again.collect()] == first and len(again.columns) == 40
    assert [(r.poi_id, r.name, round(r.latitude, 2), r.phone) for r in again.collect()] == [
        ("1", "Uno", 44.9, None), ("2", "Due", 44.91, None), ("6", "Both", 44.9, None)]
    assert [(r.poi_id, r.reason) for r in spark.read.parquet(f"{root}/rejected").collect()] == [("5", "too_long")]
    assert tuple(spark.read.parquet(f"{root}/audit").first()) == (5, 1, 1, 3)
    assert layers.table_tags(spark, "`m_agg`.`city_summary`") == layers.DEFAULT_TAG


def test_map_to_tables_keeps_every_extracted_number(spark, sf0001):
    root = work_folder(spark, "test-map")
    places = layers.build_places_from_map(read_table(spark, sf0001, "osm_elements"), read_table(spark, sf0001, "outline_points"),
                                          root, "n_raw", "n_cur", "n_agg")
    audit = spark.read.parquet(f"{root}/audit").first()
    assert audit.extracted == audit.unnamed + audit.rejected + places.count()
    assert places.count() == places.select("poi_id").distinct().count() > 0


def test_reply_audit(spark):
    # Made-up replies: 1 names three places, one of them twice and one that it was not given; 2 names none.
    replies = spark.createDataFrame([(1, "..."), (1, "..."), (2, "...")], "request_id long, reply string")
    mentions = spark.createDataFrame([(1, 1, "Cafe Uno", 0.5), (1, 2, "bar", None), (1, 3, "Nowhere", 1.0), (1, 4, "Cafe Uno", 9.0)],
                                     "request_id long, position int, mention string, quoted_km double")
    resolved = spark.createDataFrame([(1, "Cafe Uno", 1, 1, "a", "Cafe Uno", 0.75), (1, "bar", 2, 2, "b", "Bar", 2.0)],
                                     "request_id long, mention string, position int, rank int, poi_id string, name string, distance_km double")
    assert {tuple(r) for r in audit_replies(replies, mentions, resolved).collect()} == {(1, 3, 2, 1, 1, 0.25), (2, 0, 0, 0, 0, None)}
