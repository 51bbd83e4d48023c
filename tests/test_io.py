import os
import tempfile

from placekit.schemas import EXTRACT_COLUMNS, EXTRACT_HEADER
from placekit.sources import csv_files, raw_load


def fresh_dir():
    return tempfile.mkdtemp(prefix="placekit-test-")


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_extracts_keeps_file_and_line_order(spark):
    d = fresh_dir()
    header = ",".join(EXTRACT_HEADER)
    blank = "," * 22
    write_text(f"{d}/a.csv", header + "\n" + "\n".join(
        f'{i},44.9,-93.2,node,"Name, {i} ""q""",{blank[:-1]}' for i in range(1, 6)) + "\n")
    write_text(f"{d}/b.csv", header + "\n" + f"9,,,way,Café,{blank[:-1]}\n")
    df = csv_files.read_extracts(spark, [f"{d}/a.csv", f"{d}/missing.csv", f"{d}/b.csv"])
    rows = sorted(df.collect(), key=lambda r: (r.source_rank, r.line_no))
    assert [(r.source_rank, r.line_no, r.osm_id) for r in rows] == \
        [(0, 1, "1"), (0, 2, "2"), (0, 3, "3"), (0, 4, "4"), (0, 5, "5"), (2, 1, "9")]
    assert rows[0].name == 'Name, 1 "q"' and rows[-1].name == "Café"
    assert rows[-1].osm_lat is None and df.columns[2:] == list(EXTRACT_COLUMNS)


def test_line_numbers_across_splits(spark):
    d = fresh_dir()
    header = ",".join(EXTRACT_HEADER)
    lines = [f"{i},1,2,node,n{i}" + "," * 19 for i in range(20000)]
    write_text(f"{d}/big.csv", header + "\n" + "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = csv_files.read_extracts(spark, [f"{d}/big.csv"])
        bad = df.where(f"cast(osm_id as long) + 1 != line_no").count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert bad == 0 and df.count() == 20000


def test_export_round_trip_keeps_spaces_and_quotes(spark):
    d = fresh_dir()
    df = spark.createDataFrame([("1", " a, b ", 'say "hi"', None, 2.5), ("2", "", "x\ny", "z", 0.0)],
                               "id string, a string, b string, c string, v double")
    csv_files.export_csv(df, f"{d}/out", ["id", "b", "a", "v"])
    back = csv_files.read_text_csv(spark, f"{d}/out", ["id", "b", "a", "v"])
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("1", 'say "hi"', " a, b ", "2.5"), ("2", "x\ny", None, "0.0")]


def test_raw_load_rejects_and_rerun(spark):
    # Staged lines made up for the test: one good, three bad, one header.
    good = ",".join(["p1", "44.9", "-93.2", '"Cafe, ""Oak"""', "Food & Drink"] + [""] * 18)
    lines = [
        ("f1", 1, "POI_ID,LATITUDE,..."), ("f1", 2, good), ("f1", 2, good),
        ("f1", 3, ",".join(["p2", "bad", "-93.2"] + [""] * 20)),
        ("f1", 4, ",".join(["p3"] * 22)),
        ("f1", 5, ",".join(["p4", "44.9", "-93.2", "n", "c"] + [""] * 11 + ["55105-12345"] + [""] * 6)),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    target = fresh_dir() + "/load"
    rows = raw_load.load_raw_files(spark, df, target).collect()
    assert [(r.poi_id, r.name, r.latitude) for r in rows] == [("p1", 'Cafe, "Oak"', 44.9)]
    rej = {r.line_no: r.reason for r in raw_load.committed(spark, target, "rejects").collect()}
    assert rej == {3: "bad_number", 4: "field_count", 5: "too_long"}
    again = raw_load.load_raw_files(spark, df, target)
    assert again.count() == 1
    assert os.path.isdir(target + "/manifest")


def test_inferred_read(spark):
    d = fresh_dir()
    write_text(f"{d}/x.csv", "id,lat,name\n20050000000,44.5,a\n20050000001,,  b \n")
    df = csv_files.read_inferred(spark, f"{d}/x.csv")
    assert dict(df.dtypes) == {"id": "bigint", "lat": "double", "name": "string"}
    assert sorted(r.name for r in df.collect()) == ["  b ", "a"]


def test_theme_extract_dataset_round_trip(spark):
    tags = list(EXTRACT_COLUMNS[4:])
    first = dict.fromkeys(tags)
    first.update(name=' Café, "Oak" ', amenity="cafe")
    second = dict.fromkeys(tags)
    second.update(name="  spaced  ", shop="bakery")
    rows = [("food_drink", 1, 44.9, -93.2, "node", *[first[t] for t in tags]),
            ("shops", 2, 45.0, -93.1, "way", *[second[t] for t in tags])]
    schema = ("theme string, osm_id long, osm_lat double, osm_lon double, osm_type string, "
              + ", ".join(f"{t} string" for t in tags))
    df = spark.createDataFrame(rows, schema)
    out = fresh_dir() + "/extracts"
    counts = {r.theme: r.rows_written for r in csv_files.write_extracts(df, out).collect()}
    assert counts == {"food_drink": 1, "shops": 1}
    back = {r.theme: r for r in csv_files.read_extract_dataset(spark, out).collect()}
    assert back["food_drink"].name == ' Café, "Oak" ' and back["food_drink"].osm_id == "1"
    assert back["shops"].name == "  spaced  " and back["shops"].shop == "bakery"
    assert back["shops"].amenity is None and back["shops"].osm_lat == "45.0"
