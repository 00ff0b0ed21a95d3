"""Sampled and approximate results, checked by the laws they promise."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code
from lakezones.operators.current import current_flights
from lakezones.plans import models, profiling
from tests.conftest import tables


def _flights(spark, scale="sf0.01"):
    return spark.read.parquet(f"{tables(scale)}/flights.parquet")


def test_bernoulli_sample_is_a_sub_multiset_of_the_right_size(spark):
    d = tables("odd")
    full = Counter(tuple(r) for r in _flights(spark, "odd").collect())
    sample = profiling.bernoulli_sample(spark, d).collect()
    n = sum(full.values())
    assert abs(len(sample) - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    assert not Counter(tuple(r) for r in sample) - full


def test_seeded_sample_repeats_on_the_same_layout(spark):
    d = tables("sf0.01")
    a = sorted(map(tuple, profiling.bernoulli_sample(spark, d, seed=7).collect()), key=str)
    b = sorted(map(tuple, profiling.bernoulli_sample(spark, d, seed=7).collect()), key=str)
    assert a == b


def test_approx_row_count_law(spark):
    for scale in ("sf0.01", "odd"):
        n = _flights(spark, scale).count()
        row = profiling.approx_row_count(spark, tables(scale)).collect()[0]
        assert row["approx_rows"] % 100 == 0
        assert abs(row["approx_rows"] - n) <= 5 * math.sqrt(99 * n)
        k = row["approx_rows"] / 100
        assert math.isclose(row["std_error"], math.sqrt(k * 0.99) / 0.01)


def test_stratified_sample_keeps_small_origins_whole(spark):
    d = tables("odd")
    df = _flights(spark, "odd").withColumn("o", clean_code("ORIGIN"))
    sizes = {r["o"]: r["count"] for r in df.groupBy("o").count().collect()}
    got = (profiling.stratified_sample_by_origin(spark, d).withColumn("o", clean_code("ORIGIN"))
           .groupBy("o").count().collect())
    kept = {r["o"]: r["count"] for r in got}
    for origin, n in sizes.items():
        f = min(1.0, 100 / n)
        k = kept.get(origin, 0)
        assert abs(k - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1, origin


def test_approx_distinct_within_bounds(spark):
    d = tables("sf0.01")
    exact = {r[0]: r[1] for r in profiling.column_distinct_profile(spark, d).collect()}
    approx = {r[0]: r[1] for r in profiling.approx_distinct_profile(spark, d).collect()}
    for col, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(approx[col] - n) <= bound, col


def test_quantiles_are_values_with_bounded_rank_error(spark):
    d = tables("odd")
    cur = current_flights(_flights(spark, "odd")).withColumn("origin", clean_code("ORIGIN"))
    values = {}
    for r in cur.where(F.col("ARR_DELAY").isNotNull()).select("origin", "ARR_DELAY").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in profiling.approx_delay_quantiles(spark, d).collect():
        vs = sorted(values.get(r["origin"], []))
        assert r["n"] == len(vs)
        if not vs:
            assert r["p50"] is None
            continue
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert p in vs
            lo = sum(v < p for v in vs)
            hi = sum(v <= p for v in vs)
            target = q * len(vs)
            assert lo - 0.01 * len(vs) - 1 <= target <= hi + 0.01 * len(vs) + 1


def test_classifier_beats_origin_share_baseline(spark):
    flights = _flights(spark)
    examples = models.delay_examples(flights)
    train = examples.where(F.year("FL_DATE").isin(2016, 2017))
    test = examples.where(F.year("FL_DATE") == 2018)
    scored = models.score(models.fit_delay_model(spark, train), test)
    shares = train.groupBy("f_origin").agg(F.avg("label").alias("b"))
    overall = train.agg(F.avg("label")).collect()[0][0]
    base = (test.join(shares, "f_origin", "left")
            .select("label", F.coalesce("b", F.lit(overall)).alias("p_delayed")))
    assert models.area_under_roc(scored) >= models.area_under_roc(base)


def test_classifier_scores_every_2018_arrival(spark):
    flights = _flights(spark)
    out = models.train_and_score(spark, flights)
    want = models.delay_examples(flights).where(F.year("FL_DATE") == 2018).count()
    row = out.agg(F.count(F.lit(1)), F.min("p_delayed"), F.max("p_delayed")).collect()[0]
    assert row[0] == want
    assert 0.0 <= row[1] <= row[2] <= 1.0
    assert out.columns == models.KEY_COLUMNS + ["p_delayed"]
