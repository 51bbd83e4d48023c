from pyspark.sql import functions as F

from placekit.operators import grounding

# Replies and names below are made up for the tests.


def replies_df(spark, rows):
    return spark.createDataFrame(rows, "request_id long, reply string")


def ranked_df(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, rank int, poi_id string, name string, distance_km double")


def test_extract_mentions_heading_forms(spark):
    reply = ("Intro\n**1. Oak Cafe** (0.9km away)\n**2. Elm Deli (1.5KM AWAY)**\n"
             "3. **Birch Bar**\n**4. **\n**5. Pine (ask for the patio)** about 1 km\n")
    got = grounding.extract_mentions(replies_df(spark, [(1, reply), (1, reply)])).collect()
    got = sorted((r.position, r.mention, r.quoted_km) for r in got)
    assert got == [(1, "Oak Cafe", None), (2, "Elm Deli", 1.5), (3, "Birch Bar", None),
                   (4, "Pine", None)]


def test_extract_mentions_caps_at_twenty(spark):
    reply = "\n".join(f"**{i}. Place {i}**" for i in range(1, 25))
    got = grounding.extract_mentions(replies_df(spark, [(1, reply)])).collect()
    assert len(got) == 20 and max(r.position for r in got) == 20


def test_resolve_prefers_quoted_distance_then_nearest(spark):
    ranked = ranked_df(spark, [(1, 1, "a", "Oak Cafe", 0.4), (1, 2, "b", "Oak Cafe", 1.0),
                               (2, 1, "c", "Oak Cafe", 0.4), (2, 2, "d", "Oak Cafe", 1.0)])
    mentions = spark.createDataFrame(
        [(1, 1, "Oak Cafe", 0.9), (2, 1, "oak cafe!", None), (2, 2, "Nowhere", None)],
        "request_id long, position int, mention string, quoted_km double")
    got = {r.request_id: r.poi_id for r in grounding.resolve_mentions(mentions, ranked).collect()}
    assert got == {1: "b", 2: "c"}


def test_number_recommendations_skips_unmatched(spark):
    ranked = ranked_df(spark, [(1, 1, "a", "Oak", 1.0), (1, 2, "b", "Elm", 2.0),
                               (1, 3, "c", "Elm", 2.0)])
    mentions = spark.createDataFrame(
        [(1, 1, "Oak", None), (1, 2, "Ghost", None), (1, 3, "Elm", None)],
        "request_id long, position int, mention string, quoted_km double")
    resolved = grounding.resolve_mentions(mentions, ranked)
    got = sorted((r.rank, r.number)
                 for r in grounding.number_recommendations(resolved, ranked).collect())
    assert got == [(1, 1), (2, 2), (3, 2)]


def test_match_routes_needs_two_stops(spark):
    ranked = ranked_df(spark, [(1, 1, "a", "Oak Cafe", 1.0), (1, 2, "b", "Elm Deli", 2.0),
                               (2, 1, "c", "Oak Cafe", 1.0)])
    reqs = spark.createDataFrame([(1, ["elm", "ghost", "oak", "elm"]), (2, ["oak", "ghost"])],
                                 "request_id long, history array<string>")
    got = sorted((r.request_id, r.stop, r.visit, r.poi_id)
                 for r in grounding.match_routes(reqs, ranked).collect())
    assert got == [(1, 1, "elm", "b"), (1, 2, "oak", "a"), (1, 3, "elm", "b")]


def test_mentioned_and_lookup(spark):
    ranked = ranked_df(spark, [(1, 1, "a", "Oak Cafe", 1.0), (1, 2, "b", "Oak", 2.0),
                               (1, 3, "c", "Oak", 3.0), (1, 4, "d", None, 3.0)])
    mentions = spark.createDataFrame([(1, 1, "oak", None), (1, 2, "Oak Cafe Annex", None)],
                                     "request_id long, position int, mention string, "
                                     "quoted_km double")
    hl = sorted(r.rank for r in grounding.mentioned_pois(mentions, ranked).collect())
    assert hl == [1, 2, 3]
    look = {r.mention: (r.rank, r.poi_id) for r in
            grounding.lookup_names(mentions, ranked).collect()}
    assert look == {"oak": (3, "c"), "Oak Cafe Annex": (1, "a")}


def test_places_meet_the_mentions_of_their_request_without_a_shuffle(spark, capsys):
    ranked = ranked_df(spark, [(1, 1, "a", "Oak Cafe", 1.0), (1, 2, "b", "Elm", 2.0), (1, 3, "c", None, 3.0), (2, 1, "b", "Elm", 1.0)])
    mentions = spark.createDataFrame([(1, 1, "OAK", None), (1, 2, "Elm!", 2.5), (2, 1, "Oak", None)],
                                     "request_id long, position int, mention string, quoted_km double")
    lists = {r.request_id: r.mentions for r in grounding.list_mentions(mentions).collect()}
    rows = spark.createDataFrame([(*r, lists[r.request_id]) for r in ranked.collect()], ranked.schema.add(
        "mentions", grounding.list_mentions(mentions).schema["mentions"].dataType))
    found = grounding.mentioned_pois(None, rows)
    assert sorted((r.request_id, r.rank) for r in found.collect()) == [(1, 1), (1, 2)]
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    listed = rows.groupBy("request_id", "mentions").agg(F.collect_list(F.struct("rank", "poi_id", "name", "distance_km")).alias("places"))
    for job in (grounding.resolve_mentions, grounding.lookup_names, grounding.mentioned_pois):
        expected = sorted(job(mentions, ranked).collect())
        assert sorted(job(None, rows).collect()) == sorted(job(None, listed).collect()) == expected != []


def test_contexts_and_prompts(spark):
    ranked = spark.createDataFrame(
        [(1, 2, "b", None, 0, "Shopping", None, None, None, None, None, 2.0),
         (1, 1, "a", "Oak", 3, "Food & Drink", "cafe", "Asian", "Mo-Fr", "", "Edina", 0.35)],
        "request_id long, rank int, poi_id string, name string, data_quality_score int, "
        "category string, sub_category_1 string, ethnicity_reference string, "
        "opening_hours string, website string, city string, distance_km double")
    ctx = grounding.build_contexts(ranked).first()
    assert ctx.poi_count == 2
    assert ctx.context == ("- Oak | 0.35km away | category: Food & Drink / cafe | ethnicity: "
                           "Asian | hours: Mo-Fr | city: Edina\n"
                           "- None | 2.0km away | category: Shopping")
    reqs = spark.createDataFrame(
        [(1, 44.9, -93.2, "hi", ["Oak", "Elm"], "Asian", True),
         (2, 44.9, -93.2, "hi", [], "Any", False)],
        "request_id long, lat double, lon double, message string, history array<string>, "
        "ethnicity string, search_mode boolean")
    out = {r.request_id: r for r in
           grounding.build_prompts(reqs, grounding.build_contexts(ranked)).collect()}
    assert out[1].mode == "search" and out[1].fallback_reply is None
    assert ctx.context in out[1].user_prompt and "Oak → Elm" in out[1].user_prompt
    assert "44.9, -93.2" in out[1].user_prompt and "Asian" in out[1].user_prompt
    assert out[2].mode == "chat" and out[2].user_prompt is None
    assert out[2].fallback_reply.startswith("I couldn't find any POIs")


def test_label_locations(spark):
    geo = spark.createDataFrame([
        (44.9778, -93.265, '{"address": {"city": "", "town": "Edina", "state": "Minnesota"}}'),
        (44.9778, -93.265, '{"address": {"county": "Hennepin"}}'),
        (44.9778, -93.265, '{"address": {}}'),
        (44.97781, -93.26504, '{"error": {"code": 1}}'),
        (1.0, 2.0, '{bad json'),
        (1.0, 2.0, '{bad json'),
    ], "lat double, lon double, response string")
    got = sorted(r.label for r in grounding.label_locations(geo).collect())
    assert got == sorted(["Edina, Minnesota", "Hennepin", "Unknown area",
                          "44.9778, -93.2650", "1.0000, 2.0000"])
