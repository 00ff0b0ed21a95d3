"""Streams and incremental loads on small made-up inputs, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakezones import storage
from lakezones.operators.current import current_flights
from lakezones.plans import lake, raw_ingest
from lakezones.schema import FLIGHT_NAMES, FLIGHTS_SCHEMA
from lakezones.sources import rawfiles
from lakezones.streaming import landing


def _report(day, num, origin, loaded, arr_delay=5.0, cancelled=0.0, batch="2018.csv"):
    # A made-up delay report; unset fields are null.
    row = dict.fromkeys(FLIGHT_NAMES)
    row.update(FL_DATE=dt.date(2018, 1, day), OP_CARRIER="AA", OP_CARRIER_FL_NUM=num,
               ORIGIN=origin, DEST="JFK", CRS_DEP_TIME=900, CRS_ARR_TIME=1100,
               ARR_DELAY=arr_delay, CANCELLED=cancelled, DIVERTED=0.0, DISTANCE=500.0,
               CRS_ELAPSED_TIME=120.0, BATCH=batch,
               LOADED_AT=dt.datetime(2018, 1, day + 1, 8, 0, 0, loaded))
    return tuple(row[n] for n in FLIGHT_NAMES)


WAVES = [
    [_report(1, 1, "ABR", 1), _report(1, 1, "ABR", 1), _report(1, 2, " abr", 2)],
    [_report(2, 3, None, 3), _report(2, 4, "", 4, cancelled=1.0)],
    [_report(1, 1, "ABR", 9, arr_delay=40.0, batch="2018-resend.csv")],
]


def _land(spark, landing_dir, i, rows):
    tmp = f"{landing_dir}-staging/{i}"
    spark.createDataFrame(rows, FLIGHTS_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [p for p, _, _ in storage.list_files(spark, tmp, ".parquet")][0]
    storage.rename(spark, part, f"{landing_dir}/wave-{i}.parquet")


def _all(spark):
    return spark.createDataFrame([r for w in WAVES for r in w], FLIGHTS_SCHEMA)


def test_merge_stopped_in_its_swap_loses_nothing(spark, workdir, monkeypatch):
    silver, staging = f"{workdir}/silver", f"{workdir}/merge"
    first, second = (spark.createDataFrame(w, FLIGHTS_SCHEMA) for w in WAVES[:2])
    lake.merge_latest(spark, first, silver, f"{staging}/0")
    write = lake.write_partitioned

    def stop_in_swap(df, path, keys, dynamic=False):
        if dynamic:  # the old month is gone and the new one not yet in place
            storage.rename(spark, f"{silver}/flight_month=201801", f"{workdir}/gone")
            raise _Stop
        return write(df, path, keys, dynamic=dynamic)
    monkeypatch.setattr(lake, "write_partitioned", stop_in_swap)
    with pytest.raises(_Stop):
        lake.merge_latest(spark, second, silver, f"{staging}/1")
    monkeypatch.undo()
    lake.merge_latest(spark, second, silver, f"{staging}/1")
    got = sorted(map(tuple, spark.read.parquet(silver).select(*FLIGHT_NAMES).collect()), key=str)
    assert got == sorted(map(tuple, current_flights(first.union(second)).collect()), key=str)


@pytest.mark.parametrize("merge, combine", [(lake.merge_latest, "latest_distinct_reports"),
                                            (lake.merge_history, "report_history")])
def test_merge_compares_only_flights_reported_again(spark, workdir, monkeypatch, merge, combine):
    compare, compared = getattr(lake, combine), []

    def count(rows):
        compared.append(rows.count())
        return compare(rows)
    monkeypatch.setattr(lake, combine, count)
    first = [_report(day, num, "ABR", num) for day in (1, 2) for num in range(50)]
    late = [_report(1, 7, "ABR", 99, arr_delay=40.0), _report(1, 60, "ABR", 60)]
    for i, rows in enumerate((first, late, late)):
        merge(spark, spark.createDataFrame(rows, FLIGHTS_SCHEMA), f"{workdir}/silver", f"{workdir}/merge/{i}")
    assert compared == [0, 2, 4 if combine == "latest_distinct_reports" else 5]
    got = spark.read.parquet(f"{workdir}/silver").select(*FLIGHT_NAMES).collect()
    gone = [first[7]] if combine == "latest_distinct_reports" else []
    assert sorted(map(tuple, got), key=str) == sorted([r for r in first + late if r not in gone], key=str)


def test_merge_stopped_while_files_are_moved_is_finished(spark, workdir, monkeypatch):
    silver, rename, moved = f"{workdir}/silver", storage.rename, []
    first, late = ([(dt.date(2018, month, 1), *_report(1, num, "ABR", loaded)[1:]) for month in (1, 2) for num in nums]
                   for loaded, nums in ((1, range(50)), (99, [7])))
    frames = [spark.createDataFrame(rows, FLIGHTS_SCHEMA) for rows in (first, late)]
    lake.merge_latest(spark, frames[0], silver, f"{workdir}/0")
    want = sorted(map(tuple, current_flights(frames[0].union(frames[1])).collect()), key=str)

    def stop(*args):
        if moved:
            raise _Stop
        moved.append(args)
        rename(*args)
    monkeypatch.setattr(storage, "rename", stop)
    with pytest.raises(_Stop):
        lake.merge_latest(spark, frames[1], silver, f"{workdir}/1")
    monkeypatch.undo()
    lake.merge_latest(spark, frames[1], silver, f"{workdir}/1")
    got = sorted(map(tuple, spark.read.parquet(silver).select(*FLIGHT_NAMES).collect()), key=str)
    assert got == want


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


class _Stop(RuntimeError):
    pass


def test_incremental_load_is_once_per_file(spark, workdir):
    header = ",".join(FLIGHT_NAMES[:27]) + ","
    line = "2018-01-02,AA,{n},ABR,JFK,100,101.0,1.0,,,,,200,,,0.0,,0.0,60.0,,,300.0,,,,,,"
    raw, silver, quar, ledger = (f"{workdir}/raw", f"{workdir}/silver", f"{workdir}/q",
                                 f"{workdir}/ledger")
    _write(f"{raw}/ds/2018/a.csv", header + "\n" + line.format(n=1) + "\n" + "2018-01-02,AA\n")
    assert len(landing.load_new_files(spark, raw, silver, quar, ledger)) == 1
    assert landing.load_new_files(spark, raw, silver, quar, ledger) == []
    _write(f"{raw}/ds/2018/b.csv", line.format(n=2) + "\n" + line.format(n=3) + "\n")

    def stop(step):
        if step == "silver_written":
            raise _Stop(step)
    with pytest.raises(_Stop):
        landing.load_new_files(spark, raw, silver, quar, ledger, on_step=stop)
    assert len(landing.load_new_files(spark, raw, silver, quar, ledger)) == 1
    rows = landing.read_loaded(spark, silver).select("file_name", "line_no",
                                                     "OP_CARRIER_FL_NUM").collect()
    assert sorted(tuple(r) for r in rows) == [("ds/2018/a.csv", 2, 1), ("ds/2018/b.csv", 1, 2),
                                              ("ds/2018/b.csv", 2, 3)]
    bad = landing.read_loaded(spark, quar).select("line_no", "reason").collect()
    assert [tuple(r) for r in bad] == [(3, "fields")]


def test_split_file_has_the_line_numbers_of_a_whole_one(spark, workdir):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    lines[7] = ""
    _write(f"{workdir}/raw/ds/2018/long.csv", "\n".join(lines) + "\n")
    _write(f"{workdir}/raw/ds/2018/other.csv", "only\r\n\nlast")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        text = spark.read.option("recursiveFileLookup", "true").text(f"{workdir}/raw")
        assert text.select("_metadata.file_block_start").distinct().count() > 5
        got = sorted(map(tuple, rawfiles.read_landed_lines(spark, f"{workdir}/raw").collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [("ds/2018/long.csv", i + 1, t) for i, t in enumerate(lines)]
    assert got == want + [("ds/2018/other.csv", 1, "only\r"), ("ds/2018/other.csv", 2, ""),
                          ("ds/2018/other.csv", 3, "last")]


def _lines(spark, *rows):
    return spark.createDataFrame(list(rows), "file_name string, line_no bigint, line string")


GOOD_LINE = "2018-01-02,AA,1,ABR,JFK,100,101.0,1.0,,,,,200,,,0.0,,0.0,60.0,,,300.0,,,,,,"


def test_corrected_file_replaces_its_earlier_rows(spark, workdir):
    silver, quar = f"{workdir}/silver", f"{workdir}/q"
    landing.write_loaded_lines(_lines(spark, ("d/2018/a.csv", 1, "broken"), ("d/2018/b.csv", 1, "bad"),
                                      ("d/2018/c.csv", 1, GOOD_LINE)), silver, quar)
    landing.write_loaded_lines(_lines(spark, ("d/2018/a.csv", 1, GOOD_LINE),
                                      ("d/2018/c.csv", 1, "spoilt")), silver, quar)
    got = sorted(map(tuple, landing.loaded_counts(spark, silver, quar).collect()))
    assert got == [("d/2018/a.csv", 1, 0), ("d/2018/b.csv", 0, 1), ("d/2018/c.csv", 0, 1)]


def test_loading_one_year_keeps_the_others(spark, workdir):
    paths = [f"{workdir}/{n}" for n in ("silver", "q", "counts")]
    raw_ingest.load_landed_lines(_lines(spark, ("d/2016/a.csv", 1, GOOD_LINE),
                                        ("d/2017/b.csv", 1, "bad")), *paths)
    raw_ingest.load_landed_lines(_lines(spark, ("d/2017/b.csv", 1, GOOD_LINE)), *paths)
    silver, counts = spark.read.parquet(paths[0]), spark.read.parquet(paths[2])
    bad = spark.read.schema(raw_ingest.QUARANTINE_SCHEMA).parquet(paths[1])
    assert silver.count() == 2 and bad.count() == 0
    assert sorted(r["file_name"] for r in counts.collect()) == ["d/2016/a.csv", "d/2017/b.csv"]
