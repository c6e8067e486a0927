"""What the severity model relies on, and whether new accidents still look like those it learned from."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators import model as m
from crashlens.plans.severity import model_rows, new_model_inputs, stored_model_rows
from crashlens.schema import MODEL_CALENDAR, MODEL_CATEGORIES, MODEL_FLOAT_MEASURES
from crashlens.sources.csv_text import good_rows, parse_csv_lines
from crashlens.sources.tables import accidents, csv_lines, stage

INPUTS = [*m.FEATURE_COLUMNS, *MODEL_CATEGORIES]
#: Inputs with an order, compared by their cumulative shares; the others are compared value by value.
ORDERED = [*MODEL_FLOAT_MEASURES, *MODEL_CALENDAR]
#: Rows among which the values of an input are exchanged.
EXCHANGE_ROWS = 50_000


def distribution_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """input_name and drift, from 0 (same distribution) to 1, of each model input between two tables of model rows.

    For ordered inputs it is the largest difference of the shares of rows up to
    any value, for the others half the summed differences of each value's share.
    Without rows on either side every drift is null. Rows are counted per
    value first, so only distinct values are ever sorted.
    """
    values = F.array(*(F.struct(
        F.lit(c).alias("input_name"), (F.col(c).cast("double") if c in ORDERED else F.lit(None).cast("double")).alias("number"),
        (F.lit(None).cast("string") if c in ORDERED else F.col(c).cast("string")).alias("text")) for c in INPUTS))
    rows = old.select(F.explode(values).alias("v"), F.lit(0).alias("is_new")).union(new.select(F.explode(values), F.lit(1)))
    counts = rows.groupBy("v.input_name", "v.number", "v.text").agg(F.count_if(F.col("is_new") == 0).alias("old"), F.sum("is_new").alias("new"))
    whole = Window.partitionBy("input_name")
    so_far = whole.orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c, w: F.sum(c).over(w) / F.nullif(F.sum(c).over(whole), F.lit(0))
    alone = lambda c: F.col(c) / F.nullif(F.sum(c).over(whole), F.lit(0))
    gaps = counts.select("input_name", F.abs(share("old", so_far) - share("new", so_far)).alias("up_to"), F.abs(alone("old") - alone("new")).alias("alone"))
    drift = gaps.groupBy("input_name").agg(F.when(F.col("input_name").isin(ORDERED), F.max("up_to")).otherwise(F.sum("alone") / 2).alias("drift"))
    names = old.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, INPUTS))).alias("input_name"))
    return names.join(drift, "input_name", "left")


def exchange_losses(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """How much accuracy a fitted model loses when one input is exchanged between rows: input_name, accuracy_loss, changed_share.

    Every row gets each input in turn from another row, drawn at random but
    repeatably, and keeps the rest. ``changed_share`` is the share of
    predictions that change. Both are near 0 for inputs that the model does not need.
    """
    groups = max(1, rows.count() // EXCHANGE_ROWS)
    place = F.xxhash64(F.lit(1), "id")
    among = Window.partitionBy(F.pmod(place, F.lit(groups))).orderBy(F.xxhash64(F.lit(2), "id"), *rows.columns)
    every = among.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct(*INPUTS)
    paired = rows.select("id", m.LABEL, *INPUTS, F.coalesce(F.lead(own).over(among), F.first(own).over(every)).alias("other"))
    predicted = stage(m.predict(model, paired, keep=["other", *INPUTS]).withColumnRenamed("prediction", "usual"), "usual_predictions")
    # A row that gets an equal value keeps its prediction, so only the others are predicted again.
    unlike = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"other.{c}")), F.lit(c)) for c in INPUTS)))
    each = predicted.withColumn("input_name", F.explode(unlike))
    mixed = each.select("id", m.LABEL, "usual", "input_name", *(F.when(F.col("input_name") == c, F.col(f"other.{c}")).otherwise(F.col(c)).alias(c) for c in INPUTS))
    right = lambda c: F.count_if(F.col(c) == F.col(m.LABEL))
    again = m.predict(model, mixed, keep=["usual", "input_name"]).groupBy("input_name").agg(
        (right("usual") - right("prediction")).alias("lost"), F.count_if(F.col("usual") != F.col("prediction")).alias("changed"))
    whole = predicted.agg(F.count("*").alias("n"), right("usual").alias("right")).where("n > 0")
    found = whole.select("n", "right", F.explode(F.array(*map(F.lit, INPUTS))).alias("input_name")).join(again, "input_name", "left")
    lost, changed = F.coalesce("lost", F.lit(0)), F.coalesce("changed", F.lit(0))
    return found.select("input_name", (F.col("right") / F.col("n") - (F.col("right") - lost) / F.col("n")).alias("accuracy_loss"), (changed / F.col("n")).alias("changed_share"))


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the accidents of the CSV extracts differ, input by input, from those the severity model learned from."""
    new, lacks = new_model_inputs(good_rows(parse_csv_lines(csv_lines(spark, folder))), accidents(spark, folder))
    return distribution_drift(model_rows(spark, folder), new.where(~lacks))


def severity_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The inputs that the severity model relies on, the most important first, measured on held-out accidents."""
    train, test = m.train_test(stored_model_rows(spark, folder))
    losses = exchange_losses(m.fit_forest(train), stage(test, "held_out"))
    return losses.orderBy(F.desc("accuracy_loss"), "input_name")
