"""Zone loads on small made-up inputs: formats, overwrites, guards, restarts and plans."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones import storage, versions
from lakezones.operators import profile
from lakezones.operators.current import current_flights
from lakezones.plans import flight_stats, lake as L, models
from lakezones.session import redacted, s3a_options
from lakezones.sinks.files import spread_partitions, write_csv, write_parquet, write_partitioned
from lakezones.sources.parquet import partitioned_schema, read_partition
from lakezones.storage import Lake, OverlapError
from tests.conftest import tables


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _keys(spark):
    rows = [("ABR", 1), (None, 2), ("", 3), ("a/b c", 4), ("JFK", 5), ("007", 6)]
    return spark.createDataFrame(rows, "K string, v int")


def test_partition_keys_read_back_exactly(spark, workdir):
    out = f"{workdir}/p"
    write_partitioned(_keys(spark), out, ["K"])
    dirs = sorted(os.listdir(out))
    assert "K=__HIVE_DEFAULT_PARTITION__" in dirs and "K=a%2Fb c" in dirs
    back = spark.read.schema(partitioned_schema(_keys(spark).schema, ["K"])).parquet(out)
    got = sorted((r["v"], r["K"]) for r in back.collect())
    assert got == [(1, "ABR"), (2, None), (3, None), (4, "a/b c"), (5, "JFK"), (6, "007")]


@pytest.mark.parametrize("dynamic,expected", [(False, 1), (True, 6)])
def test_static_and_dynamic_overwrite(spark, workdir, dynamic, expected):
    out = f"{workdir}/o"
    write_partitioned(_keys(spark), out, ["K"])
    write_partitioned(_keys(spark).where("K = 'JFK'"), out, ["K"], dynamic=dynamic)
    back = spark.read.schema(partitioned_schema(_keys(spark).schema, ["K"])).parquet(out)
    assert back.count() == expected


def test_partition_read_is_pruned_and_drops_key(spark, workdir):
    out = f"{workdir}/pr"
    write_partitioned(_keys(spark), out, ["K"])
    schema = partitioned_schema(_keys(spark).schema, ["K"])
    part = read_partition(spark, out, {"K": "ABR"}, schema)
    assert part.columns == ["v"] and [r["v"] for r in part.collect()] == [1]
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(K" in plan
    assert "K=ABR" in plan and "K=JFK" not in plan
    assert read_partition(spark, out, {"K": "nowhere"}, schema).count() == 0
    for value, v in (("a/b c", 4), (None, 2), ("", 2), ("007", 6)):
        got = sorted(r["v"] for r in read_partition(spark, out, {"K": value}, schema).collect())
        assert got == ([2, 3] if v == 2 else [v]), value


def test_key_checks(spark, workdir):
    with pytest.raises(ValueError):
        write_partitioned(_keys(spark), f"{workdir}/x", ["missing"])
    with pytest.raises(ValueError):
        write_partitioned(_keys(spark), f"{workdir}/x", ["K", "v"])


def test_spread_keeps_file_laws(spark, workdir):
    # A made-up skewed key: one value holds most rows.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 10 < 8, F.lit("HOT")).otherwise(
            (F.col("id") % 50).cast("string")).alias("K"), F.col("id"))
    out = f"{workdir}/s"
    write_partitioned(df, out, ["K"], rows_per_file=5000, max_rows_per_file=8000)
    back = spark.read.schema(partitioned_schema(df.schema, ["K"])).parquet(out)
    per = L.file_balance(back, "K").collect()
    assert sum(r["n_rows"] for r in per) == 30000
    for r in per:
        assert r["max_file_rows"] <= 8000
        assert r["n_files"] <= -(-r["n_rows"] // 1000) + 4
    hot = [r for r in per if r["origin"] == "HOT"][0]
    assert hot["n_files"] >= 3


def test_overlap_guard_refuses_all_spellings(spark, workdir):
    src = f"{workdir}/silver/ds/2018"
    write_parquet(spark.range(3), src)
    for dest in (src, src + "/", f"{workdir}/silver/./ds/2018", f"{src}/inner",
                 f"{workdir}/silver", "file:" + src):
        with pytest.raises(OverlapError):
            L.silver_to_gold(spark, src, dest, "id")
    assert spark.read.parquet(src).count() == 3
    assert not storage.exists(spark, f"{src}/inner")


def test_repeated_loads_replace_what_was_there(spark, workdir):
    raw, silver, gold = (f"{workdir}/{zone}" for zone in ("raw", "silver", "gold"))
    write_csv(spark.range(5).selectExpr("id v", "'a' K"), raw, header=True)
    write_partitioned(_keys(spark), gold, ["K"])
    for _ in range(2):
        assert L.raw_to_silver(spark, raw, silver).rows_written == 5
        assert L.silver_to_gold(spark, silver, gold, "K").rows_written == 5
    assert spark.read.parquet(silver).count() == spark.read.parquet(gold).count() == 5
    assert [d for d in os.listdir(gold) if d.startswith("K=")] == ["K=a"]


def test_refresh_restart_gives_one_complete_gold(spark, workdir):
    d = tables("sf0.001")
    lake = Lake(f"{workdir}/lake")
    flights = spark.read.parquet(f"{d}/flights.parquet").where(F.year("FL_DATE") == 2018)
    write_csv(flights, lake.raw("ds", 2018), header=True,
              timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")

    class Stop(RuntimeError):
        pass

    def stop(point):
        def hook(stage):
            if stage == point:
                raise Stop(point)
        return hook
    for point in ("silver_written", "gold_staged"):
        with pytest.raises(Stop):
            L.refresh(spark, lake, "ds", 2018, on_stage=stop(point))
    results = L.refresh(spark, lake, "ds", 2018)
    gold = L.read_gold(spark, lake.gold("ds"), spark.read.parquet(lake.silver("ds", 2018)).schema,
                       ["ORIGIN"])
    n = flights.count()
    assert gold.count() == n
    assert [r.rows_written for r in results] == [n, n]
    again = L.refresh(spark, lake, "ds", 2018)
    assert all(r.skipped for r in again)
    audit = spark.read.parquet(lake.state("audit"))
    assert audit.where("stage = 'silver_to_gold'").count() == 1


def test_describe_edge_cases(spark):
    nums = spark.createDataFrame([(1,), (2,), (None,)], "n int")
    r = profile.describe_numeric(nums).collect()[0]
    assert (r["n"], r["mean"], round(r["stddev"], 4), r["min"], r["max"]) == (2, 1.5, 0.7071,
                                                                               1.0, 2.0)
    text = spark.createDataFrame([("10",), ("9",), ("abc",)], "m string")
    t = profile.describe_text(text).collect()[0]
    assert (t["n"], t["mean"], t["min"], t["max"]) == (3, 9.5, "10", "abc")
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    x = profile.describe_numeric(nan).collect()[0]
    assert x["n"] == 2 and x["min"] == 1.0 and x["max"] != x["max"]
    empty = spark.createDataFrame([], "n int")
    e = profile.describe_numeric(empty).collect()[0]
    assert e["n"] == 0 and e["mean"] is None and e["stddev"] is None
    wide = spark.range(3).select(*[F.col("id").alias(f"c{i}") for i in range(40)])
    described = profile.describe_numeric(wide)
    assert {(r["n"], r["mean"]) for r in described.collect()} == {(3, 1.0)} and described.count() == 40
    assert profile.describe_numeric(wide, []).count() == 0


def test_current_flights_plan_has_no_window_or_python(spark):
    df = current_flights(spark.read.parquet(f"{tables('sf0.01')}/flights.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "partial_max(LOADED_AT" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_reports_stay_jvm_side(spark):
    d = tables("sf0.01")
    for fn in (flight_stats.origin_delay_stats, flight_stats.carrier_asof_enrichment,
               flight_stats.state_delay_summary):
        plan = fn(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_s3a_options_read_keys_from_environment(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "made-up-key")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "made-up-secret")
    opts = s3a_options("minio:9000", proxy_host="minio", proxy_port=9000)
    assert opts["spark.hadoop.fs.s3a.access.key"] == "made-up-key"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert opts["spark.hadoop.fs.s3.impl"].endswith("S3AFileSystem")
    assert "made-up-secret" not in str(redacted(opts))


def test_compaction_merges_small_files_and_keeps_rows(spark, workdir):
    lake = Lake(f"{workdir}/lake")
    df = _keys(spark).union(_keys(spark)).repartition(6)
    df.write.partitionBy("K").parquet(lake.gold("k"))
    report = {r["origin"]: r for r in L.compact_gold(spark, lake, "k", _keys(spark).schema,
                                                     "K").collect()}
    assert sum(r["n_rows"] for r in report.values()) == 12
    assert all(r["files_after"] == 1 for r in report.values())
    back = L.read_gold(spark, lake.gold("k"), _keys(spark).schema, ["K"])
    want = [(r["v"], r["K"] or None) for r in df.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def test_empty_partitioned_write_reads_back_empty_with_a_schema(spark, workdir):
    empty = spark.createDataFrame([], "K string, v int")
    out = f"{workdir}/empty"
    assert write_partitioned(empty, out, ["K"]) == 0
    schema = partitioned_schema(empty.schema, ["K"])
    assert spark.read.schema(schema).parquet(out).count() == 0


def _land_year(spark, lake, year, rows):
    spark.range(rows).selectExpr("concat('O', id % 3) ORIGIN", "concat('D', id % 2) DEST", f"{year} Y").write.mode(
        "overwrite").option("header", "true").csv(lake.raw("ds", year))


def test_refresh_skips_only_what_is_in_place(spark, workdir):
    lake = Lake(workdir)
    _land_year(spark, lake, 2017, 20)
    _land_year(spark, lake, 2018, 30)
    for year, rows in ((2018, 30), (2017, 20), (2018, 30)):
        L.refresh(spark, lake, "ds", year)
        gold = spark.read.parquet(versions.current_path(spark, lake.gold("ds")))
        assert [tuple(r) for r in gold.groupBy("Y").count().collect()] == [(year, rows)]
    L.refresh(spark, lake, "ds", 2018, key="DEST")
    assert os.path.isdir(f"{versions.current_path(spark, lake.gold('ds'))}/DEST=D0")
    storage.rename(spark, lake.silver("ds", 2018), f"{workdir}/lost")
    L.refresh(spark, lake, "ds", 2018, key="DEST")
    assert spark.read.parquet(lake.silver("ds", 2018)).count() == 30


@pytest.mark.parametrize("publish", [
    lambda silver, gold: L.silver_to_gold(silver.sparkSession, silver.inputFiles()[0].rsplit("/", 1)[0], gold),
    lambda silver, gold: versions.publish(silver, gold, ["ORIGIN"])])
def test_refresh_replaces_what_others_published(spark, workdir, publish):
    lake = Lake(workdir)
    for year, rows in ((2017, 20), (2018, 30)):
        _land_year(spark, lake, year, rows)
        L.refresh(spark, lake, "ds", year)
    publish(spark.read.parquet(lake.silver("ds", 2017)), lake.gold("ds"))
    read = lambda: spark.read.parquet(versions.current_path(spark, lake.gold("ds")))
    assert read().where("Y = 2017").count() == read().count() == 20
    assert [r.skipped for r in L.refresh(spark, lake, "ds", 2018)] == [True, False]
    assert read().where("Y = 2018").count() == read().count() == 30


def test_s3_schemes_name_one_store():
    assert storage.overlaps("s3://silver/x", "s3a://silver/x/y")
    assert not storage.overlaps("s3://silver/x", "s3a://silver/xy")


def test_copies_of_one_row_spread_over_files(spark, workdir):
    out = f"{workdir}/copies"
    write_partitioned(spark.range(10_000).selectExpr("'k' K", "1 V"), out, ["K"], rows_per_file=1000)
    files = spark.read.parquet(out).groupBy("_metadata.file_path").count().collect()
    assert len(files) > 3 and sum(r["count"] for r in files) == 10_000


def test_drop_repeats_cleans_silver_in_place(spark, workdir):
    silver, old = f"{workdir}/silver", f"{workdir}/old"
    spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string").write.parquet(silver)
    assert L.drop_repeats(spark, silver, f"{workdir}/staging", old).rows_written == 2
    assert sorted(r["a"] for r in spark.read.parquet(silver).collect()) == [1, 2]
    assert spark.read.parquet(old).count() == 3


def test_stopped_drop_of_repeats_is_finished(spark, workdir, monkeypatch):
    silver, staging, replaced = (f"{workdir}/{name}" for name in ("silver", "staging", "replaced"))
    write_parquet(spark.range(5).union(spark.range(5)), silver)
    move = storage.rename

    def stop(session, source, destination):
        if source == staging:
            raise RuntimeError("stopped")
        move(session, source, destination)

    monkeypatch.setattr(storage, "rename", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        L.drop_repeats(spark, silver, staging, replaced)
    monkeypatch.setattr(storage, "rename", move)
    assert L.drop_repeats(spark, silver, staging, replaced).rows_written == 5
    assert spark.read.parquet(silver).count() == 5 and spark.read.parquet(replaced).count() == 10


def test_delay_model_saves_its_metrics(spark, workdir):
    scored = models.delay_classifier(spark, tables("sf0.001"), f"{workdir}/model")
    metrics = json.loads(spark.read.text(f"{workdir}/model/metrics").first()[0])
    assert scored.count() > 0 and 0.5 < metrics["train_auc"] <= 1 and 0 <= metrics["test_auc"] <= 1


def test_republished_year_replaces_only_that_year(spark, workdir):
    gold = f"{workdir}/gold"
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("ORIGIN", T.StringType()),
                           T.StructField("batch_year", T.IntegerType())])

    def publish(year, rows):
        silver = tempfile.mkdtemp(dir=workdir) + "/silver"
        spark.createDataFrame(rows, "v int, ORIGIN string").write.parquet(silver)
        L.publish_year(spark, silver, gold, year)

    def one_origin():
        part = read_partition(spark, gold, {"ORIGIN": "A/B"}, schema)
        return sorted((r["batch_year"], r["v"]) for r in part.collect())
    publish(2016, [(1, "A/B"), (2, None)])
    publish(2017, [(3, "A/B"), (4, "C")])
    assert one_origin() == [(2016, 1), (2017, 3)]
    publish(2017, [(5, "C")])
    assert one_origin() == [(2016, 1)]
    everything = spark.read.schema(schema).parquet(gold).collect()
    assert sorted(r["v"] for r in everything) == [1, 2, 5]
    with pytest.raises(ValueError, match="outermost"):
        read_partition(spark, gold, {"batch_year": "2016"}, schema)
    with pytest.raises(FileNotFoundError):
        read_partition(spark, gold, {"ORIGIN": "Z"}, schema, must_exist=True)


def test_rows_of_one_key_are_spread_without_gathering_them_first(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spread = spread_partitions(spark.range(1000).selectExpr("concat('hub', id % 1) K", "id V"), ["K"], 100)
        plan = spread._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reconcile_counts_rows_after_bringing_equal_ones_together(spark):
    schema = "a int, b string"
    expected = [(1, "x"), (1, "x"), (2, None), (3, "")]
    zones = {"same": expected[::-1], "other": [(1, "x"), (2, None), (2, None), (3, None)], "empty": []}
    found = L.reconcile(spark.createDataFrame(expected, schema),
                        {name: spark.createDataFrame(rows, schema) for name, rows in zones.items()})
    assert sorted(map(tuple, found.collect())) == [("empty", 0, 4, 0), ("other", 4, 2, 2), ("same", 4, 0, 0)]
    below = found._jdf.queryExecution().sparkPlan().toString().partition("REBALANCE")[2]
    assert "Scan" in below and "Aggregate" not in below
