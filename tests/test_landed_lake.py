"""The scheduled load from landed files to gold: every file once, whole runs only."""

from __future__ import annotations

import os

import pytest

from lakezones.functions.rawtext import HEADERS
from lakezones.plans import landed_lake
from lakezones.schema import FIELD_NAMES
from lakezones.storage import Lake


def _line(origin: str, delay: str, date: str = "2018-01-02") -> str:
    values = {"FL_DATE": date, "OP_CARRIER": "XX", "OP_CARRIER_FL_NUM": "7", "ORIGIN": origin, "DEST": "BBB", "ARR_DELAY": delay}
    return ",".join(values.get(name, "") for name in FIELD_NAMES) + ","


def _land(root: str, name: str, *lines: str) -> None:
    path = os.path.join(root, "delays", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join([HEADERS[","], *lines]) + "\n")


def _after(spark, lake):
    return sorted(map(tuple, landed_lake.gold_after_each_run(spark, lake, "delays").collect()), key=str)


class _Stop(RuntimeError):
    pass


@pytest.mark.parametrize("step", ["silver_written", "gold_written", "files_listed"])
def test_stopped_run_neither_loses_nor_doubles_a_file(spark, workdir, step):
    raw, lake = f"{workdir}/landing", Lake(f"{workdir}/lake")
    _land(raw, "2017/a.csv", _line("AAA", "5.0"), _line("AAA", "5.0"), _line("", ""), "bad")
    landed_lake.run_load(spark, raw, lake, "delays")
    first = [(1, "AAA", 2, 2, 10.0), (1, None, 1, 1, None)]
    assert _after(spark, lake) == first
    _land(raw, "2018/b.csv", _line("aaa", "1.0"), _line("AAA", "2.0"), _line("AAA", "x"))

    def stop(done):
        if done == step:
            raise _Stop
    with pytest.raises(_Stop):
        landed_lake.run_load(spark, raw, lake, "delays", on_step=stop)
    assert _after(spark, lake) == first and landed_lake.read_silver(spark, lake, "delays").count() == 3
    _land(raw, "2018/c.csv", _line("CCC", "3.0"))
    landed_lake.run_load(spark, raw, lake, "delays")
    landed_lake.run_load(spark, raw, lake, "delays")
    assert _after(spark, lake) == sorted([
        *first, (2, "AAA", 3, 1, 12.0), (2, "CCC", 1, 1, 3.0), (2, "aaa", 1, 1, 1.0), (2, None, 1, 0, None),
        (3, "AAA", 3, 0, 12.0), (3, "CCC", 1, 0, 3.0), (3, "aaa", 1, 0, 1.0), (3, None, 1, 0, None)], key=str)
    audit = landed_lake.load_audit(spark, lake, "delays").orderBy("run").collect()
    assert [tuple(r)[:5] for r in audit] == [(1, 1, 5, 3, 1), (2, 2, 6, 3, 1), (3, 0, 0, 0, 0)]
    assert all(r.started_at <= r.ended_at for r in audit)
    bad = landed_lake.read_quarantine(spark, lake, "delays").select("file_name", "line_no", "reason").collect()
    assert sorted(map(tuple, bad)) == [("delays/2017/a.csv", 5, "fields"), ("delays/2018/b.csv", 4, "value")]


def test_nothing_landed(spark, workdir):
    lake = Lake(f"{workdir}/lake")
    landed_lake.run_load(spark, f"{workdir}/landing", lake, "delays")
    assert _after(spark, lake) == [] and landed_lake.load_audit(spark, lake, "delays").count() == 1
