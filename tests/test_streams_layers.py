from placekit.plans import catalog, layers
from placekit.session import work_folder


def test_history_stream_equals_batch(spark, sf0001):
    stream = catalog.latest_histories_stream(spark, sf0001)
    batch = catalog.latest_session_histories(spark, sf0001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_publish_twice_same_tables_and_tags(spark, sf0001):
    root = work_folder(spark, "test-warehouse")
    raw = catalog._raw(spark, sf0001)
    dbs = dict(raw_db="t_raw", curated_db="t_cur", aggregate_db="t_agg")
    one = sorted(tuple(r) for r in layers.publish_layers(raw, root, **dbs).collect())
    two = sorted(tuple(r) for r in layers.publish_layers(raw, root, **dbs).collect())
    assert one == two
    widths = {t: w for _, t, _, w in one}
    assert [widths[t] for t in ("raw", "base", "address", "enriched", "hours", "final", "names",
                                "processed", "curated_view")] == [23, 23, 25, 32, 34, 36, 39, 40, 28]
    assert layers.table_tags(spark, "`t_cur`.`processed`") == layers.DEFAULT_TAG
    assert layers.table_tags(spark, "`t_agg`.`city_summary`") == layers.DEFAULT_TAG
    refreshed = layers.refresh_processed(spark, "t_cur")
    assert refreshed.count() == raw.count()
    assert layers.table_tags(spark, "`t_cur`.`names`") == layers.DEFAULT_TAG
