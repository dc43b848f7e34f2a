"""Write strategies: merges, window replacement, delete-insert and high-water selection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators import writers as w

SCHEMA = "k string, t timestamp_ntz, v int, d date"


def rows(spark, items):
    return spark.createDataFrame([(k, dt.datetime.fromisoformat(t), v, dt.date.fromisoformat(t[:10]))
                                  for k, t, v in items], SCHEMA)


def stored(spark, path):
    df = w.read_table(spark, path)
    if df is None:
        return []
    cols = ["d", "k", "t", "v"] + sorted(c for c in df.columns if c not in ("d", "k", "t", "v"))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: r[1])


def test_merge_replaces_matching_keys_inserts_new_and_is_repeatable(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1), ("b", "2019-01-02 10:00:00", 1)]), scratch, "d")
    batch = rows(spark, [("a", "2019-01-01 10:00:00", 2), ("c", "2019-01-03 10:00:00", 3)])
    w.merge_upsert(spark, batch, scratch, ["k"], "d")
    first = stored(spark, scratch)
    assert [(r[1], r[3]) for r in first] == [("a", 2), ("b", 1), ("c", 3)]
    w.merge_upsert(spark, batch, scratch, ["k"], "d")
    assert stored(spark, scratch) == first


def test_merge_moves_a_key_between_partitions(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1)]), scratch, "d")
    w.merge_upsert(spark, rows(spark, [("a", "2019-01-05 10:00:00", 2)]), scratch, ["k"], "d")
    assert [(r[1], r[3]) for r in stored(spark, scratch)] == [("a", 2)]


def test_merge_rejects_repeated_keys_before_any_change(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1)]), scratch, "d")
    before = stored(spark, scratch)
    with pytest.raises(w.DuplicateKeyError):
        w.merge_upsert(spark, rows(spark, [("b", "2019-01-01 10:00:00", 1), ("b", "2019-01-02 10:00:00", 2)]),
                       scratch, ["k"], "d")
    assert stored(spark, scratch) == before


def test_merge_widens_the_schema_and_old_rows_read_null(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1), ("b", "2019-02-01 10:00:00", 1)]), scratch, "d")
    batch = rows(spark, [("b", "2019-02-01 10:00:00", 5)]).withColumn("extra", F.lit("new"))
    w.merge_upsert(spark, batch, scratch, ["k"], "d")
    got = {r.k: (r.v, r.extra) for r in w.read_table(spark, scratch).collect()}
    assert got == {"a": (1, None), "b": (5, "new")}
    assert w.read_table(spark, scratch).columns[-2:] in (["extra", "d"], ["d", "extra"])


def test_first_merge_into_nothing_stores_the_batch(spark, scratch):
    w.merge_upsert(spark, rows(spark, [("a", "2019-01-01 10:00:00", 1)]), scratch, ["k"], "d")
    assert len(stored(spark, scratch)) == 1


def test_replace_window_keeps_outside_rows_and_empties_the_window(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1), ("b", "2019-01-02 10:00:00", 1),
                             ("c", "2019-01-03 10:00:00", 1)]), scratch, "d")
    empty = rows(spark, []).drop("d")
    w.replace_window(spark, empty, scratch, "t", "2019-01-02", "2019-01-03", "d", F.to_date("t"))
    assert [r[1] for r in stored(spark, scratch)] == ["a", "c"]
    batch = rows(spark, [("x", "2019-01-02 11:00:00", 9)]).drop("d")
    for _ in range(2):
        w.replace_window(spark, batch, scratch, "t", "2019-01-02", "2019-01-03", "d", F.to_date("t"))
        assert [r[1] for r in stored(spark, scratch)] == ["a", "c", "x"]


def test_partial_day_window_keeps_the_rest_of_its_day(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-02 08:00:00", 1), ("b", "2019-01-02 13:00:00", 1)]), scratch, "d")
    batch = rows(spark, [("n", "2019-01-02 12:30:00", 2)]).drop("d")
    w.replace_window(spark, batch, scratch, "t", "2019-01-02 12:00:00", "2019-01-03 00:00:00", "d", F.to_date("t"))
    assert [r[1] for r in stored(spark, scratch)] == ["a", "n"]


def test_delete_insert_drops_every_row_sharing_a_key(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1), ("b", "2019-01-01 11:00:00", 1),
                             ("c", "2019-01-02 10:00:00", 1)]), scratch, "d")
    batch = rows(spark, [("x", "2019-01-01 09:00:00", 2), ("y", "2019-01-01 09:30:00", 2)])
    for _ in range(2):
        w.delete_insert(spark, batch, scratch, ["d"], "d")
        assert [r[1] for r in stored(spark, scratch)] == ["c", "x", "y"]


def test_high_water_rows(spark):
    source = rows(spark, [("a", "2019-01-01 10:00:00", 1), ("b", "2019-01-02 10:00:00", 1), ("c", "2019-01-03 10:00:00", 1)])
    target = rows(spark, [("b", "2019-01-02 10:00:00", 1)])
    assert [r.k for r in w.high_water_rows(source, target, "t").collect()] == ["c"]
    assert w.high_water_rows(source, None, "t").count() == 3
    assert w.high_water_rows(source, target.limit(0), "t").count() == 3
    late = w.high_water_rows(source, target, "t", lookback=dt.timedelta(days=1))
    assert sorted(r.k for r in late.collect()) == ["b", "c"]


def test_write_new_fails_if_the_folder_exists(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1)]), scratch)
    with pytest.raises(Exception):
        w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1)]), scratch)


def test_day_partitions_cover_partial_days():
    assert w.day_partitions("2019-01-01 12:00:00", "2019-01-03 00:00:00") == [dt.date(2019, 1, 1), dt.date(2019, 1, 2)]
    assert w.day_partitions("2019-01-01", "2019-01-01") == []


def test_a_merge_that_fails_leaves_the_table_and_no_files(spark, scratch):
    path, schema = f"{scratch}/t", "id int, v string"
    w.write_new(spark.createDataFrame([(1, "a"), (2, "b")], schema), path)
    before = w._children(spark, path)
    batch = spark.createDataFrame([(2, "c"), (3, "d")], schema).withColumn(
        "v", F.when(F.col("id") == 3, F.raise_error(F.lit("lost")).cast("string")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        w.merge_upsert(spark, batch, path, ["id"])
    assert w._children(spark, path) == before and w.versions(spark, path) == [1]
    assert sorted(map(tuple, w.read_table(spark, path).collect())) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("partition_col", [None, "d"])
def test_a_reader_during_a_merge_sees_one_whole_version(spark, scratch, monkeypatch, partition_col):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1), ("b", "2019-01-02 10:00:00", 1)]), scratch, partition_col)
    before, seen, publish = stored(spark, scratch), [], w._publish
    early = w.read_table(spark, scratch)

    def watched(*args):
        """Reads when all rows are written and the version is about to appear."""
        seen.append(stored(spark, scratch))
        publish(*args)

    monkeypatch.setattr(w, "_publish", watched)
    w.merge_upsert(spark, rows(spark, [("b", "2019-01-03 10:00:00", 2), ("c", "2019-01-01 10:00:00", 3)]), scratch, ["k"], partition_col)
    assert seen == [before]
    assert [(r[1], r[3]) for r in stored(spark, scratch)] == [("a", 1), ("b", 2), ("c", 3)]
    assert early.count() == 2  # begun before the merge, ended after it
    assert w.versions(spark, scratch) == [1, 2] and w.read_table(spark, scratch, 1).count() == 2


def test_a_second_writer_of_the_same_version_fails(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1)]), scratch)
    with pytest.raises(FileExistsError):
        w._publish(spark, scratch, 1, w.load_version(spark, scratch, 1))


def test_untouched_partitions_keep_their_files(spark, scratch):
    w.write_new(rows(spark, [("a", "2019-01-01 10:00:00", 1), ("b", "2019-01-02 10:00:00", 1)]), scratch, "d")
    files = {r.k: r.f for r in w.read_table(spark, scratch).select("k", F.input_file_name().alias("f")).collect()}
    w.replace_partitions(spark, rows(spark, [("c", "2019-01-02 10:00:00", 1)]), scratch, "d")
    after = {r.k: r.f for r in w.read_table(spark, scratch).select("k", F.input_file_name().alias("f")).collect()}
    assert after.keys() == {"a", "c"} and after["a"] == files["a"]


def test_a_plain_folder_of_files_can_be_merged_into(spark, scratch):
    rows(spark, [("a", "2019-01-01 10:00:00", 1), ("b", "2019-01-02 10:00:00", 1)]).write.partitionBy("d").parquet(scratch)
    w.merge_upsert(spark, rows(spark, [("b", "2019-01-02 10:00:00", 2)]), scratch, ["k"], "d")
    assert [(r[1], r[3]) for r in stored(spark, scratch)] == [("a", 1), ("b", 2)]


def test_merge_with_null_and_special_partition_values(spark, scratch):
    path, schema = f"{scratch}/t", "id int, v string, part string"
    w.write_new(spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", "x:1"), (4, "d", "01")], schema), path, "part")
    w.merge_upsert(spark, spark.createDataFrame([(1, "n", None), (3, "m", "y")], schema), path, ["id"], "part")
    rows = w.read_table(spark, path).select("id", "v", F.col("part").cast("string")).collect()
    assert sorted((tuple(r) for r in rows), key=str) == [(1, "n", None), (2, "b", None), (3, "m", "y"), (4, "d", "01")]


def test_files_of_an_unfinished_first_write_are_no_table(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(f"{path}/_temporary/0/part")
    assert w.read_table(spark, path) is None


def test_merge_with_the_partition_in_its_key_reads_no_other_partition(spark, scratch):
    w.write_new(spark.createDataFrame([(1, "a", "old"), (2, "b", "old")], "id int, part string, v string"), scratch, "part")
    batch = spark.createDataFrame([(1, "a", "new"), (3, "a", "new")], "id int, part string, v string")
    assert w._affected_partitions(None, batch, ["id", "part"], "part") == ["a"]
    w.merge_upsert(spark, batch, scratch, ["id", "part"], "part")
    assert sorted(tuple(r) for r in w.read_table(spark, scratch).select("id", "part", "v").collect()) == [(1, "a", "new"), (2, "b", "old"), (3, "a", "new")]
