from datetime import datetime, timedelta

from pyspark.sql import functions as F

from strata.llm.revisits import canonical_url, resolve

START = datetime(2024, 1, 1)
SCHEMA = "record_id long, url string, at timestamp, kind string, headers map<string,string>, status string"


def test_canonical_urls(spark):
    same = ["http://WWW.a.example:80/x/?b=2&a=1&utm_source=m#top", "https://a.example/x?a=1&b=2", " https://a.example/x/?a=1&&b=2&ref=q"]
    got = spark.createDataFrame([(u,) for u in same], "u string").select(canonical_url(F.col("u"))).distinct().collect()
    assert [r[0] for r in got] == ["a.example/x?a=1&b=2"]


def test_latest_earlier_response_across_slices(spark):
    rows, expected, last = [], {}, {}
    for i in range(400):  # made-up captures of three pages, one every other hour
        url, at = f"http://h.example/{i % 3}", START + timedelta(hours=2 * i)
        if i % 7 == 0 or i % 31 == 0:
            rows.append((i, url, at, "response", {"etag": f'"{i % 5}"', "server": "s"}, ""))
            last[url] = i
        else:
            seen = last.get(url)
            tag = i % 5 if seen is None or i % 2 else seen % 5
            rows.append((i, url, at, "revisit", {"etag": f'W/"{tag}"', "server": "t", "date": "d"}, ""))
            expected[i] = (None, "no_response") if seen is None else (seen, "resolved") if tag == seen % 5 else (None, "changed")
    got = {r.revisit_id: r for r in resolve(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.response_id, r.status) for i, r in got.items()} == expected
    done = next(r for r in got.values() if r.status == "resolved")
    assert done.headers["server"] == "s" and done.headers["date"] == "d"


def test_odd_records(spark):
    rows = [
        (1, "http://a.example", START, "response", {"last-modified": "m"}, None), (2, "http://a.example", START, "revisit", {}, None),
        (3, "http://a.example/", START + timedelta(1), "revisit", {"last-modified": "m"}, None), (4, None, START, "revisit", None, None),
        (5, "http://a.example", None, "revisit", {}, None), (6, "http://a.example", START + timedelta(9), "revisit", None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.revisit_id: (r.response_id, r.status) for r in resolve(df).collect()}
    none = (None, "no_response")
    assert got == {2: none, 3: (1, "resolved"), 4: none, 5: none, 6: (None, "unverified")}
    assert resolve(df.limit(0)).collect() == []
