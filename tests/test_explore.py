import datetime as dt


from golden import lines_df

from encore import jobs
from encore.sources import explore


def test_discover_schema_kinds(spark):
    # made-up records covering every JSON kind
    rows = [("app-logs/a.json", '{"a":1,"b":1.0,"c":"x","d":null,"e":[1],"f":{"g":1},"h":true}'),
            ("app-logs/a.json", '{"a":2.5e3,"userid":"1","userId":"2"}'),
            ("app-logs/a.json", '{"a":1}{"a":2}')]
    got = {r.key_name: (r.records, r.null_records, r.kinds)
           for r in explore.discover_schema({"log": lines_df(spark, rows)}).collect()}
    assert got["a"] == (2, 0, ["integer", "number"])
    assert got["b"] == (1, 0, ["number"])
    assert got["d"] == (1, 1, [])
    assert got["e"][2] == ["array"] and got["f"][2] == ["object"] and got["h"][2] == ["boolean"]
    assert "userid" in got and "userId" in got


def test_discover_schema_tells_how_large_numbers_are_written(spark):
    # made-up records with numbers that 64 bits do not hold
    rows = [("app-logs/a.json", '{"a":10000000000000000000,"b":10000000000000000000.0,"c":1e40}'),
            ("app-logs/a.json", '{"a":-%s,"b":1e19,"c":9223372036854775808.5}' % ("9" * 45))]
    got = {r.key_name: r.kinds
           for r in explore.discover_schema({"log": lines_df(spark, rows)}).collect()}
    assert got == {"a": ["integer"], "b": ["number"], "c": ["number"]}


def test_exploring_parses_each_line_once(spark):
    lines = lines_df(spark, [("app-logs/a.json", '{"a":1}'), ("app-logs/a.json", "no record")])
    for found in (explore.discover_schema({"log": lines}), explore.read_json_inferred(lines)):
        assert found._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
        assert found.count() == 1


def test_size_mb_rounds_half_to_even(spark):
    when = dt.datetime(2024, 1, 1)
    listing = spark.createDataFrame(
        [("app-logs/a", "b", 1500, when), ("app-logs/b", "b", 2500, when),
         ("app-logs/", "b", 0, when), ("song-catalog/x", "b", 2501, when)],
        "key string, bucket string, size_bytes bigint, last_modified timestamp")
    got = {r.key: r.size_mb for r in explore.file_manifest(listing, "app-logs/").collect()}
    assert got == {"app-logs/a": 0.002, "app-logs/b": 0.002, "app-logs/": 0.0}
    summary = {r.prefix: (r.objects, r.empty_objects, r.total_bytes)
               for r in explore.dataset_size_summary(listing).collect()}
    assert summary == {"app-logs/": (3, 1, 4000), "song-catalog/": (1, 0, 2501)}


def test_keys_that_differ_in_case_stay_apart(spark, tmp_path):
    lines = spark.createDataFrame([
        ("a", 1, '{"userId": "1", "userid": "2", "none": null, "empty": {}, "in": {"x": 1, "X": "b"}}'),
        ("b", 1, '{"userid": "3", "userid_2": 4, "file_key": "own", "odd name": 5}'),
    ], "file_key string, line_no int, line string")
    explore.read_json_inferred(lines).write.parquet(str(tmp_path / "records"))
    rows = {r["file_key"]: r.asDict(recursive=True)
            for r in spark.read.parquet(str(tmp_path / "records")).collect()}
    assert (rows["a"]["userId"], rows["a"]["userid_3"], rows["a"]["userid_2"]) == ("1", "2", None)
    assert (rows["b"]["userId"], rows["b"]["userid_3"], rows["b"]["userid_2"]) == (None, "3", 4)
    assert rows["b"]["file_key_2"] == "own" and rows["b"]["odd name"] == 5
    assert rows["a"]["none"] is None and rows["a"]["in"] == {"X": "b", "x_2": 1}


def test_inferred_records_of_both_datasets_can_be_stored(spark, tmp_path):
    # made-up records of a song, and of an event that spells one key in two ways
    rows = {"song_lines": '{"song_id": "S1", "year": 0, "artist_latitude": null}',
            "log_lines": '{"userId": "1", "userid": "2", "page": "Home"}'}
    for name, line in rows.items():
        lines_df(spark, [(name, line)]).write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs.read_json_inferred(spark, str(tmp_path)).write.parquet(str(tmp_path / "records"))
    got = {r["file_key"]: r for r in spark.read.parquet(str(tmp_path / "records")).collect()}
    assert got["song_lines"]["song_id"] == "S1" and got["song_lines"]["userId"] is None
    assert (got["log_lines"]["userId"], got["log_lines"]["userid_2"]) == ("1", "2")
