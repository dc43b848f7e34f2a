"""Readers: line scans and CSV inference, paged APIs, JSON records, JDBC round trips."""

from __future__ import annotations

import gzip
import json
import uuid
from pathlib import Path
from pyspark.sql import types as T
from meterline.sources import pages as pg


def write_files(root: Path, files: dict[str, str]) -> str:
    for rel, text in files.items():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(text)
    return str(root)


# Made-up CSV files for the test: three layouts of one feed, number forms drifting.
FHV_FILES = {
    "raw/fhv/2019/01/fhv_tripdata_2019-01_000.csv":
        "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number\n"
        "B00001,2019-01-01 10:00:00,2019-01-01 10:10:00,92,,,B00001\n"
        " B00002 ,2019-01-02 10:00:00,2019-01-02 10:10:00,,5,,\n\n",
    "raw/fhv/2020/01/fhv_tripdata_2020-01_000.csv":
        "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,SR_Flag\n"
        "b00003,2020-01-01 10:00:00,2020-01-01 10:10:00,92.0,7.0,\n",
}


def make_pages(root: Path, feed: str, bodies: list) -> None:
    for i, body in enumerate(bodies, start=1):
        p = root / feed / f"{i}.json"
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(body if isinstance(body, str) else json.dumps(body))


def test_pages_stop_at_the_first_empty_page(spark, tmp_path, scratch):
    # Made-up API responses: two full pages, an empty one, then a stale page that must not be read.
    make_pages(tmp_path, "trips-a", [[{"n": 1}, {"n": 2}], [{"n": 3}], [], [{"n": 4}]])
    make_pages(tmp_path, "keyed", [{"k1": {"v": 1}}, {}])
    make_pages(tmp_path, "short", [[{"n": 1}]])
    src = pg.PagedSource(url=f"file://{tmp_path}/{{feed}}/{{page}}.json")
    out = pg.read_pages(spark, src, ["trips-a", "keyed", "short"], f"{scratch}/pages", wave=2)
    got = sorted((r.feed, r.page, r.records) for r in out.collect())
    assert got == [("keyed", 1, 1), ("short", 1, 1), ("trips-a", 1, 2), ("trips-a", 2, 1)]


def test_records_round_trip_as_json(spark):
    bodies = [("f", 1, json.dumps([{"a": 1, "b": [1, 2]}, None, "x"])),
              ("g", 1, json.dumps({"k2": {"z": "é  "}, "k1": 3})), ("h", 1, "[]")]
    df = spark.createDataFrame(bodies, "feed string, page int, body string")
    recs = {(r.feed, r.position): (r.record_key, json.loads(r.record)) for r in pg.select_records(df).collect()}
    assert recs == {("f", 0): (None, {"a": 1, "b": [1, 2]}), ("f", 1): (None, None), ("f", 2): (None, "x"),
                    ("g", 0): ("k2", {"z": "é  "}), ("g", 1): ("k1", 3)}


def test_normalise_flattens_structs_and_splits_arrays(spark):
    schema = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("fare", T.StructType([T.StructField("amount", T.DoubleType())])),
                           T.StructField("tags", T.ArrayType(T.StringType()))])
    recs = spark.createDataFrame([(1, json.dumps({"id": "a", "fare": {"amount": 2.5}, "tags": ["x", "y"]})),
                                  (2, json.dumps({"id": "b"}))], "position int, record string")
    tables = pg.normalise(recs, schema, ["position"], "t")
    assert sorted(tuple(r) for r in tables["t"].collect()) == [(1, "a", 2.5), (2, "b", None)]
    assert sorted(tuple(r) for r in tables["t__tags"].collect()) == [(1, 0, "x"), (1, 1, "y")]


def test_python_table_source_runs_user_code_per_task(spark):
    import pandas as pd

    from meterline.sources.files import python_table_source

    def months(batches):
        for pdf in batches:
            yield pd.DataFrame({"month": pdf["month"], "rows": pdf["month"] * 10})

    tasks = spark.createDataFrame([(m,) for m in range(1, 13)], "month int").repartition(4)
    out = python_table_source(tasks, months, "month int, rows int")
    assert sorted(tuple(r) for r in out.collect()) == [(m, m * 10) for m in range(1, 13)]
