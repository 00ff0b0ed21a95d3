"""Publishing complete versions: what readers see, stopped publishes, the way back."""

from __future__ import annotations

import os

import pytest

from lakezones import versions


def _rows(spark, *values):
    return spark.createDataFrame([(value, f"k{value % 2}") for value in values], "v int, K string")


def _read(spark, root):
    return sorted(row.v for row in spark.read.parquet(versions.current_path(spark, root)).collect())


def test_readers_see_whole_versions(spark, workdir):
    root = f"{workdir}/gold"
    assert versions.current_path(spark, root) == root and versions.published(spark, root) == []
    versions.publish(_rows(spark, 1, 2), root, ["K"])
    began = spark.read.parquet(versions.current_path(spark, root))
    files = {name: os.stat(name.removeprefix("file://")).st_ino for name in began.inputFiles()}

    def stop(folder):
        assert spark.read.parquet(folder).count() == 1
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        versions.publish(_rows(spark, 9), root, ["K"], on_written=stop)
    assert _read(spark, root) == [1, 2]
    _, rows = versions.publish(_rows(spark, 3), root, ["K"])
    assert rows == 1 and _read(spark, root) == [3]
    assert sorted(row.v for row in began.collect()) == [1, 2]
    assert {name: os.stat(name.removeprefix("file://")).st_ino for name in began.inputFiles()} == files


def test_going_back(spark, workdir):
    root = f"{workdir}/gold"
    for value in (1, 2, 3):
        versions.publish(_rows(spark, value), root, ["K"])
    versions.go_back(spark, root)
    assert _read(spark, root) == [2]
    versions.publish(_rows(spark, 4), root, ["K"])
    for value in (2, 1):  # 3 was given up before 4 came
        versions.go_back(spark, root)
        assert _read(spark, root) == [value]
    with pytest.raises(LookupError):
        versions.go_back(spark, root)


def test_a_version_can_be_made_from_the_one_it_replaces(spark, workdir):
    root = f"{workdir}/gold"
    versions.publish(_rows(spark, 1, 2, 3), root, ["K"])
    versions.publish(spark.read.parquet(versions.current_path(spark, root)).where("v > 1"), root, ["K"])
    assert _read(spark, root) == [2, 3]
