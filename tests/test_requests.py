import datetime

from placekit.operators.requests import latest_histories, parse_requests, rejected_requests

# Request bodies below are made up for the tests.
TS = datetime.datetime(2026, 3, 2, 12, 0, 0)


def log_df(spark, rows):
    return spark.createDataFrame(
        [(i, TS + datetime.timedelta(minutes=m), ep, body) for i, m, ep, body in rows],
        "request_id long, received_at timestamp, endpoint string, body string")


def test_defaults_types_and_rejections(spark):
    log = log_df(spark, [
        (1, 0, "/api/recommend", '{}'),
        (2, 0, "/api/recommend", '{"lat": "44.9", "lon": -93, "search_mode": "false", '
                                 '"history": ["a", "b"], "session_id": "", "extra": 1}'),
        (3, 0, "/api/recommend", '{"lat": "abc"}'),
        (4, 0, "/api/recommend", '{"lat": 44.9, "lon": true}'),
        (5, 0, "/api/recommend", '{"lat": 44.9'),
        (6, 0, "/api/nearby", '{"category": "Shopping", "search_mode": true, "lat": null}'),
        (7, 0, "/api/recommend", '[1, 2]'),
        (8, 0, "/api/recommend", '{"search_mode": 0, "message": null, "category": "Health"}'),
        (8, 0, "/api/recommend", '{"search_mode": 0, "message": null, "category": "Health"}'),
    ])
    ok = {r.request_id: r for r in parse_requests(log).collect()}
    assert set(ok) == {1, 2, 6, 8}
    d = ok[1]
    assert (d.lat, d.lon, d.message, d.history, d.session_id, d.ethnicity, d.category,
            d.search_mode) == (44.9778, -93.265, "What should I do next?", [], "default", "Any",
                               "ALL", False)
    assert (ok[2].lat, ok[2].lon, ok[2].search_mode, ok[2].history, ok[2].session_id) == \
        (44.9, -93.0, True, ["a", "b"], "")
    assert (ok[6].category, ok[6].search_mode, ok[6].lat) == ("ALL", False, 44.9778)
    assert (ok[8].search_mode, ok[8].message, ok[8].category) == \
        (False, "What should I do next?", "Health")
    bad = {r.request_id: r.reason for r in rejected_requests(log).collect()}
    assert bad == {3: "bad_lat", 4: "bad_lon", 5: "invalid_json", 7: "not_an_object"}


def test_latest_history_wins_even_when_empty(spark):
    log = log_df(spark, [
        (1, 0, "/api/recommend", '{"session_id": "s", "history": ["a"]}'),
        (3, 5, "/api/recommend", '{"session_id": "s", "history": []}'),
        (2, 5, "/api/recommend", '{"session_id": "s", "history": ["late"]}'),
        (4, 9, "/api/nearby", '{"session_id": "s"}'),
        (5, 1, "/api/recommend", '{"history": ["x"]}'),
    ])
    got = {r.session_id: (r.history, r.request_id) for r in
           latest_histories(parse_requests(log)).collect()}
    assert got == {"s": ([], 3), "default": (["x"], 5)}


def test_repeated_fields_mixed_histories_and_endless_numbers(spark):
    log = log_df(spark, [(1, 0, "/api/recommend", '{"lat": 44.9, "lat": 45, "history": ["a", 5, null, "b", ["c"]]}'),
                         (2, 0, "/api/recommend", '{"lat": "1e999"}'), (3, 0, "/api/recommend", '{"lon": "-1e999"}'),
                         (4, 0, "/api/recommend", '{"history": "a"}')])
    assert {r.request_id: (r.lat, r.history) for r in parse_requests(log).collect()} == {
        1: (45.0, ["a", "b"]), 4: (44.9778, [])}
    assert {r.request_id: r.reason for r in rejected_requests(log).collect()} == {2: "bad_lat", 3: "bad_lon"}
