"""Severity model jobs: input preparation, split, forest fit, prediction and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import model as m
from crashlens.operators.joins import join_lookup
from crashlens.plans.cleaning import clean_accidents, clean_table
from crashlens.schema import MODEL_CATEGORIES, MODEL_FLOAT_MEASURES
from crashlens.session import new_run_dir
from crashlens.sources.csv_text import good_rows, parse_csv_lines
from crashlens.sources.tables import accidents, csv_lines, stage


ROWS_PER_PARTITION, LEAST_PARTITIONS = 2_000_000, 12


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The model input built from the raw accident table of ``folder``."""
    return m.model_features(clean_table(spark, folder))


def stored_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The model input written once as Parquet to the shared checkpoint folder.

    The split, the fit and the scoring each pass over the rows; reading them
    from one stored copy avoids re-running the cleaning for each pass and
    survives lost executors.
    """
    return spread(stage(model_rows(spark, folder), "model_rows"))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt by id into one partition per ROWS_PER_PARTITION, LEAST_PARTITIONS at least, each in order.

    The forest's bagging draws rows by their place, so a layout that follows
    from the rows alone gives the same trees on any cluster and file count.
    Partitions are few and large, since each one counts its rows for every
    node of every tree, and all these counts are shuffled and merged.
    """
    partitions = max(LEAST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    return df.repartition(partitions, "id").sortWithinPartitions(*df.columns)


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, non-negative-duration rows: id, label, the 31 inputs."""
    return model_rows(spark, folder)


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The numbering of the seven category inputs, most frequent value first."""
    return m.index_categories(model_rows(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """id and part ('train' or 'test') of every model row; 30% test, repeatable."""
    return m.assign_split(model_rows(spark, folder)).select("id", "part")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest on the training rows and save the fitted pipeline (category indexes,
    assembler and forest) to a fresh folder under the shared folder; one row per input with
    its importance and the saved model's path."""
    train, _ = m.train_test(stored_model_rows(spark, folder))
    model = m.fit_forest(train)
    path = new_run_dir(spark, "train_forest") + "/model"
    model.write().overwrite().save(path)
    importances = m.feature_importances(model)
    return spark.createDataFrame(
        [(name, value, path) for name, value in importances], "feature string, importance double, model_path string"
    )


def predict_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted severity of every held-out row by the forest fitted on the training rows."""
    train, test = m.train_test(stored_model_rows(spark, folder))
    return m.predict(m.fit_forest(train), test)


def _score_model(train: DataFrame, test: DataFrame, pipeline=None) -> DataFrame:
    predictions = m.predict(m.fit_forest(train, pipeline), test)
    scores = m.classification_scores(predictions)
    train_rows = train.select(F.count(F.lit(1))).scalar()
    return scores.select(train_rows.alias("train_rows"), F.col("n").alias("test_rows"), "accuracy", "weighted_f1")


def severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 70% of the model rows and score on the rest: row counts, accuracy, weighted F1."""
    train, test = m.train_test(stored_model_rows(spark, folder))
    return _score_model(train, test)


def severity_model_one_state(spark: SparkSession, folder: str, state: str = "CA") -> DataFrame:
    """The severity model for one state's accidents, without state and time zone as inputs."""
    rows = spread(stage(model_rows(spark, folder).where(F.col("state") == state), "model_rows_one_state"))
    train, test = m.train_test(rows)
    categories = [c for c in MODEL_CATEGORIES if c not in ("state", "timezone")]
    return _score_model(train, test, m.forest_pipeline(categories=categories))


def severity_model_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of the severity forest for each feed.

    Severity depends strongly on the feed, so one overall score can hide a
    feed the model serves badly. One forest is fitted on the training rows;
    its test predictions are scored per source in one aggregation.
    """
    train, test = m.train_test(stored_model_rows(spark, folder))
    predictions = m.predict(m.fit_forest(train), test, keep=["source"])
    return m.classification_scores(predictions, by=["source"]).select(
        "source", F.col("n").alias("test_rows"), "accuracy", "weighted_f1"
    )


# Settings tried by cross-validation: depth and number of trees.
TUNING_GRID = {"maxDepth": [8, 16], "numTrees": [12]}
TUNING_FOLDS = 3


def severity_model_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Choose depth and tree count by 3-fold cross-validation on the training rows
    (weighted F1), then score the chosen forest on the held-out rows.

    Folds come from a seeded hash of the id, so they are repeatable and rows
    of one id stay in one fold.
    """
    train, test = m.train_test(stored_model_rows(spark, folder))
    fold = F.pmod(F.xxhash64(F.lit(m.SPLIT_SEED + 1), F.col("id")), F.lit(TUNING_FOLDS)).cast("int")
    data = m.with_label(train).withColumn("fold", fold)
    pipeline = m.forest_pipeline()
    forest = pipeline.getStages()[-1]
    grid = ParamGridBuilder()
    for name, values in TUNING_GRID.items():
        grid = grid.addGrid(forest.getParam(name), values)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid.build(), evaluator=evaluator,
        foldCol="fold", parallelism=2, seed=m.SPLIT_SEED,
    )
    fitted = cv.fit(data)
    best_index = max(range(len(fitted.avgMetrics)), key=lambda i: fitted.avgMetrics[i])
    best = fitted.getEstimatorParamMaps()[best_index]
    chosen = {p.name: v for p, v in best.items()}
    predictions = m.predict(fitted.bestModel, test)
    scores = m.classification_scores(predictions)
    return scores.select(
        F.lit(int(chosen["maxDepth"])).alias("max_depth"),
        F.lit(int(chosen["numTrees"])).alias("num_trees"),
        F.lit(float(fitted.avgMetrics[best_index])).alias("cv_weighted_f1"),
        F.lit(train.count()).alias("train_rows"),
        F.col("n").alias("test_rows"),
        "accuracy",
        "weighted_f1",
    )


def evaluate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a stand-in prediction: each row's source's most frequent severity.

    Shows the scoring on any data without fitting a model; ties between
    severities go to the smaller one.
    """
    rows = model_rows(spark, folder)
    per_source = rows.groupBy("source", "severity").agg(F.count(F.lit(1)).alias("n"))
    modes = per_source.groupBy("source").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("severity").alias("s"))).getField("s").alias("prediction")
    )
    predicted = join_lookup(rows.select("source", "severity"), modes, on="source", how="left")
    return m.classification_scores(predicted)


def save_forest(clean: DataFrame, path: str) -> PipelineModel:
    """Fit the forest on all model rows of a stored clean table; save it with its category indexes to ``path``."""
    model = m.fit_forest(spread(stage(m.model_features(clean), "model_rows")))
    model.write().overwrite().save(path)
    return model


def new_model_inputs(new: DataFrame, known: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, Column]:
    """The model's inputs of raw accidents, filled as in cleaning with the per-state values of the
    ``known`` ones, and the condition that a row lacks an input."""
    lacks = F.lit(False)
    for c in [*m.FEATURE_COLUMNS, *MODEL_CATEGORIES]:
        lacks = lacks | F.col(c).isNull()
    for c in ["tmc", *MODEL_FLOAT_MEASURES]:
        lacks = lacks | F.isnan(c)
    return stage(m.model_inputs(clean_accidents(new, known=known, keep=keep), keep=keep), "new_accidents"), lacks


def score_accidents(new: DataFrame, known: DataFrame, model_path: str) -> DataFrame:
    """Severity that a saved forest predicts for each row of ``new``: file_name, line_no, id, severity, prediction.

    ``new`` holds raw accidents with the file and line they came from. Missing
    values are filled as in cleaning, per-state ones from the ``known``
    accidents. Rows that still lack an input get no prediction; category
    values that the forest never met are scored like any other.
    """
    place = ["file_name", "line_no"]
    rows, lacks = new_model_inputs(new, known, keep=place)
    scored = PipelineModel.load(model_path).transform(rows.where(~lacks))
    found = [*place, "id", m.LABEL]
    return scored.select(*found, F.col("prediction").cast("int").alias("prediction")).unionByName(
        rows.where(lacks).select(*found, F.lit(None).cast("int").alias("prediction")))


def score_new_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the accident table, save the forest, and score the accidents of the CSV extracts with the saved copy."""
    path = new_run_dir(spark, "score_new_accidents") + "/model"
    save_forest(stage(clean_table(spark, folder), "clean"), path)
    new = good_rows(parse_csv_lines(csv_lines(spark, folder)), keep=["file_name", "line_no"])
    return score_accidents(new, accidents(spark, folder), path)


#: First year that is scored; the years before are learned from.
RISK_YEAR = 2019
MOST_SEVERE = 4


def severe_accident_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of being most severe, from 0 to 1, of each accident since 2019, by a forest that learned from earlier years."""
    rows = stage(m.model_features(stage(clean_table(spark, folder), "clean")), "model_rows")
    path = new_run_dir(spark, "severe_accident_risk") + "/model"
    model = m.fit_forest(spread(rows.where(F.col("year") < RISK_YEAR)))
    model.write().overwrite().save(path)
    scored = model.transform(rows.where(F.col("year") >= RISK_YEAR))
    # A forest that never met the level has no place for it.
    risk = F.coalesce(F.get(vector_to_array("probability"), F.lit(MOST_SEVERE)), F.lit(0.0))
    return scored.select("id", m.LABEL, risk.alias("severe_risk"))
