"""Severity classification: model input, category numbering, split, forest, scores.

The forest is Spark ML's random forest. Everything around it is plain
DataFrame work: the split is a seeded hash of the id, calibrated on an exact
bucket histogram so its shares hold on small inputs too; the scores are
aggregates over the (true, predicted) counts, a table of at most classes²
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.temporal import calendar_parts, duration_hundredths
from crashlens.schema import MODEL_CALENDAR, MODEL_CATEGORIES, MODEL_FLOAT_MEASURES, ROAD_FLAGS

LABEL = "severity"
FEATURE_COLUMNS = ["tmc", *MODEL_FLOAT_MEASURES, *ROAD_FLAGS, *MODEL_CALENDAR]

# Forest settings: 12 trees of depth 16, 150 bins.
FOREST_PARAMS = {"numTrees": 12, "maxDepth": 16, "maxBins": 150}
# Training settings that change how fast the forest is grown, not the trees:
# deep trees grow faster when each row's node is cached and more nodes are
# split per pass over the data.
TRAINING_PARAMS = {"cacheNodeIds": True, "maxMemoryInMB": 1024, "checkpointInterval": 10}
SPLIT_SEED = 2000
TEST_FRACTION = 0.3


def model_features(clean: DataFrame) -> DataFrame:
    """Model rows of the clean table: non-negative rounded duration, no missing value
    in any column; the label, numeric inputs (five as 32-bit floats), the 13 flags,
    calendar parts of the start time and the seven category columns, with the id."""
    return model_inputs(clean.where(duration_hundredths("start_time", "end_time") >= 0).dropna(how="any"))


def model_inputs(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns, id, label and inputs of every row, missing inputs included."""
    parts = calendar_parts("start_time")
    return clean.select(
        *keep,
        "id",
        LABEL,
        "tmc",
        *[F.col(c).cast("float").alias(c) for c in MODEL_FLOAT_MEASURES],
        *ROAD_FLAGS,
        *[parts[c].alias(c) for c in MODEL_CALENDAR],
        *MODEL_CATEGORIES,
    )


def index_categories(df: DataFrame, columns: Sequence[str] = MODEL_CATEGORIES) -> DataFrame:
    """Number the values of each column by falling frequency, ties by value; the most
    frequent gets 0. Output: column_name, value, n, idx (one row per distinct value).

    The window runs over distinct values only, one partition per column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = df.select(F.explode(pairs).alias("p")).select("p.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_first("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def _bucket(id_column: str, seed: int, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(buckets))


def split_threshold(df: DataFrame, id_column: str, test_fraction: float, seed: int, buckets: int) -> Column:
    """The bucket bound below which rows are test rows, as a scalar subquery.

    Rows are counted per hash bucket (at most ``buckets`` rows); the bound is
    the bucket boundary whose share of rows below it is closest to
    ``test_fraction``. The counts are exact, so the bound does not depend on
    partitioning.
    """
    hist = df.select(_bucket(id_column, seed, buckets).alias("b")).groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select((F.col("b") + 1).alias("bound"), F.sum("n").over(w).alias("below"), F.sum("n").over(Window.partitionBy()).alias("total"))
    zero = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("bound"), F.lit(0).cast("long").alias("below"), F.lit(None).cast("long").alias("total"))
    total = cum.select(F.max("total")).scalar()
    scored = cum.unionByName(zero).select(
        "bound", F.abs(F.col("below") - F.lit(test_fraction) * total).alias("gap")
    )
    best = scored.orderBy("gap", "bound").limit(1).select("bound")
    return best.scalar()


def assign_split(
    df: DataFrame,
    id_column: str = "id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    buckets: int = 65_536,
) -> DataFrame:
    """``df`` with ``part``: 'test' or 'train', by a seeded hash of the id.

    Rows with the same id share a part; the assignment is repeatable and
    independent of partitioning and of every other column.
    """
    bound = split_threshold(df, id_column, test_fraction, seed, buckets)
    part = F.when(_bucket(id_column, seed, buckets) < bound, F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn("part", part)


def train_test(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    tagged = assign_split(df, **kwargs)
    return (
        tagged.where(F.col("part") == "train").drop("part"),
        tagged.where(F.col("part") == "test").drop("part"),
    )


def forest_pipeline(
    categories: Sequence[str] = MODEL_CATEGORIES,
    numeric: Sequence[str] = FEATURE_COLUMNS,
    seed: int = SPLIT_SEED,
    **forest_params,
) -> Pipeline:
    """Index the category columns (most frequent first, unseen values allowed),
    assemble every input into one vector and fit a random forest on the label.

    The indexes enter as ordered numbers. As categories, a column with more
    values than the forest has bins would stop the fit.
    """
    params = {**FOREST_PARAMS, **forest_params}
    indexed = [f"{c}_index" for c in categories]
    indexer = StringIndexer(
        inputCols=list(categories), outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    ordered = [f"{c}_order" for c in categories]
    orders = SQLTransformer(statement=f"SELECT *, {', '.join(f'{i} + 0D AS {o}' for i, o in zip(indexed, ordered))} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[*numeric, *ordered], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", seed=seed, **TRAINING_PARAMS, **params)
    return Pipeline(stages=[indexer, orders, assembler, forest])


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def fit_forest(train: DataFrame, pipeline: Pipeline | None = None) -> PipelineModel:
    """Fit the pipeline on the training rows, persisted for the many passes of the fit."""
    data = with_label(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return (pipeline or forest_pipeline()).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """id, true severity and the predicted severity of each row (plus ``keep`` columns)."""
    scored = model.transform(with_label(rows))
    return scored.select("id", *keep, LABEL, F.col("prediction").cast("int").alias("prediction"))


def classification_scores(
    df: DataFrame, label: str = LABEL, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """n, accuracy and class-weighted F1 of ``prediction`` against ``label``: one row,
    or one row per value of the ``by`` columns.

    F1 of a class is 2PR / (P + R), 0 when P + R is 0; a class never predicted
    has precision 0. Classes are weighted by their true row counts. Everything
    is aggregated from the (group, true, predicted) counts.
    """
    by = list(by)
    conf = df.groupBy(*by, F.col(label).alias("t"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    actual = conf.groupBy(*by, F.col("t").alias("k")).agg(
        F.sum("c").alias("actual"), F.sum(F.when(F.col("t") == F.col("p"), F.col("c")).otherwise(0)).alias("tp")
    )
    predicted = conf.groupBy(*by, F.col("p").alias("k")).agg(F.sum("c").alias("predicted"))
    cond = actual["k"].eqNullSafe(predicted["k"])
    for b in by:
        cond = cond & actual[b].eqNullSafe(predicted[b])
    per_class = actual.join(predicted, cond, "left").select(
        *[actual[b] for b in by], "actual", "tp", F.coalesce("predicted", F.lit(0)).alias("predicted")
    )
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("actual")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return per_class.groupBy(*by).agg(
        F.sum("actual").alias("n"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        (F.sum(F.col("actual") * f1) / F.sum("actual")).alias("weighted_f1"),
    )


def majority_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Accuracy on ``test`` of always predicting the most frequent training label."""
    top = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), LABEL).limit(1)
    majority = top.select(LABEL).scalar()
    return test.agg(F.avg(F.when(F.col(LABEL) == majority, 1.0).otherwise(0.0)).alias("baseline_accuracy"))


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(input name, importance) of the fitted forest, in vector order."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    forest = model.stages[-1]
    names = assembler.getInputCols()
    values = forest.featureImportances.toArray()
    return list(zip(names, [float(v) for v in values]))
