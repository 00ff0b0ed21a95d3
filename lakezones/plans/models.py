"""A model of arrival delay (15 minutes or more) from what is known before departure.

Spark MLlib logistic regression over one-hot carrier, origin, destination,
month, weekday and scheduled hour plus distance and scheduled elapsed time.
Training and scoring are distributed (tree aggregation of gradients); unseen
categories and missing codes get their own slot instead of failing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.codes import clean_code
from lakezones.operators.current import current_flights
from lakezones.session import shared_dir
from lakezones.sources.tables import read_table

CATEGORIES = ["f_carrier", "f_origin", "f_dest", "f_month", "f_weekday", "f_hour"]
NUMBERS = ["DISTANCE", "CRS_ELAPSED_TIME"]
KEY_COLUMNS = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "LOADED_AT"]


def delay_examples(flights: DataFrame) -> DataFrame:
    """Current flights with a known arrival delay, their features and label."""
    cur = current_flights(flights).where(F.col("ARR_DELAY").isNotNull())
    return cur.select(
        *KEY_COLUMNS,
        F.col("OP_CARRIER").alias("f_carrier"),
        clean_code("ORIGIN").alias("f_origin"),
        clean_code("DEST").alias("f_dest"),
        F.month("FL_DATE").cast("string").alias("f_month"),
        F.dayofweek("FL_DATE").cast("string").alias("f_weekday"),
        F.floor(F.col("CRS_DEP_TIME") / 100).cast("string").alias("f_hour"),
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in NUMBERS],
        (F.col("ARR_DELAY") >= 15).cast("double").alias("label"),
    )


def delay_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_i" for c in CATEGORIES],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES],
                        outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + NUMBERS,
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[idx, ohe, vec, lr])


def fit_delay_model(spark: SparkSession, train: DataFrame,
                    model_path: str | None = None) -> PipelineModel:
    """Fit the pipeline, save it to ``model_path`` (else under the shared checkpoint
    folder) and return the saved model as loaded back.

    The loaded model carries no training summary, so scoring tasks serialize only
    coefficients and indexes, never a handle on the session.
    """
    path = model_path or f"{shared_dir(spark)}/models/delay-{uuid.uuid4().hex}"
    delay_pipeline().fit(train).write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    out = model.transform(examples)
    return out.select(*KEY_COLUMNS, "label",
                      vector_to_array("probability")[1].alias("p_delayed"))


def area_under_roc(scored: DataFrame, score_col: str = "p_delayed", label_col: str = "label",
                   bins: int = 100_000) -> float:
    """Area under the ROC curve of a score in [0, 1] against a 0/1 label.

    Scores are binned into ``bins`` equal steps and positives and negatives
    counted per bin in one aggregation; the curve is then integrated over the
    bins (at most ``bins`` rows), equal bins counting as ties.  The error is at
    most the share of pairs falling in one bin.
    """
    b = F.least(F.floor(F.col(score_col) * bins), F.lit(bins - 1)).cast("int")
    hist = (scored.groupBy(b.alias("b"))
            .agg(F.sum(F.col(label_col)).alias("pos"),
                 F.sum(1 - F.col(label_col)).alias("neg"))
            .orderBy(F.desc("b")).collect())
    n_pos = sum(r["pos"] for r in hist)
    n_neg = sum(r["neg"] for r in hist)
    if n_pos == 0 or n_neg == 0:
        return float("nan")
    tp = fp = area = 0.0
    for r in hist:
        area += r["neg"] * (tp + r["pos"] / 2.0)
        tp += r["pos"]
        fp += r["neg"]
    return area / (n_pos * n_neg)


def train_and_score(spark: SparkSession, flights: DataFrame, model_path: str | None = None,
                    train_years=(2016, 2017), score_year: int = 2018) -> DataFrame:
    """Train on ``train_years``, score ``score_year``; save the model and its metrics
    (area under ROC on both sets) under ``model_path`` when given."""
    shared_dir(spark)
    examples = delay_examples(flights).checkpoint()
    train = examples.where(F.year("FL_DATE").isin(*train_years))
    test = examples.where(F.year("FL_DATE") == score_year)
    model = fit_delay_model(spark, train, None if model_path is None else f"{model_path}/model")
    scored = score(model, test)
    if model_path is not None:
        metrics = {"train_auc": area_under_roc(score(model, train)),
                   "test_auc": area_under_roc(scored),
                   "train_years": list(train_years), "score_year": score_year}
        spark.createDataFrame([(json.dumps(metrics),)], "metrics string") \
            .coalesce(1).write.mode("overwrite").text(f"{model_path}/metrics")
    return scored.select(*KEY_COLUMNS, "p_delayed")


def delay_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores of the 2018 flights from a model trained on 2016-2017."""
    return train_and_score(spark, read_table(spark, tables_dir, "flights"), model_path)
