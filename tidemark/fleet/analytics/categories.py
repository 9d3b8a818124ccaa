"""Classify expenses with a model trained on manually labelled expense lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import deduplicate_lines
from tidemark.fleet.tables import LINE_ID, LOAD_TS, read_table, table_path
from tidemark.functions.times import time_literal
from tidemark.sources.files import Folder

INPUT_COLUMNS = ("description", "supplier_id", "litres", "amount")

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_HASH_FEATURES = 1 << 15


def train_category_model(training_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier for ``category`` in a single pass over labelled lines."""
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(training_df.select("category").distinct())
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=indexer_model.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        indexer_model.transform(_with_feature_terms(training_df))
    )


def predict_categories(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_category`` without a shuffle. ``lines`` must contain ``INPUT_COLUMNS``."""
    return model.transform(_with_feature_terms(lines)).select(
        *lines.columns, "predicted_category"
    )


def suggested_categories(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trained_until: datetime = datetime(2024, 2, 15),
) -> DataFrame:
    """Predict a category for each line that is unlabelled or loaded at or after ``trained_until``.

    The model is saved in the warehouse, and later runs reuse it instead of retraining.
    """
    expenses_df = read_table(spark, data_dir, "bronze_expenses")
    is_training_row = F.col("category").isNotNull() & (
        F.col(LOAD_TS) < time_literal(trained_until)
    )
    scoring_df = deduplicate_lines(
        expenses_df.filter(~is_training_row), "category", *INPUT_COLUMNS
    )

    models_dir = table_path(spark, warehouse, "category_models")
    registry = Folder(spark, models_dir)
    entry_name = f"{trained_until:%Y%m%dT%H%M%S}.txt"
    if entry_name in registry.names():
        model = PipelineModel.load(f"{models_dir}/{registry.read(entry_name)}")
    elif expenses_df.filter(is_training_row).isEmpty():
        null_prediction = F.lit(None).cast("string").alias("predicted_category")
        return scoring_df.select(LINE_ID, "category", null_prediction)
    else:
        model = train_category_model(
            deduplicate_lines(
                expenses_df.filter(is_training_row), "category", *INPUT_COLUMNS
            )
        )
        model.save(f"{models_dir}/{model.uid}")
        registry.add(entry_name, model.uid)
    return predict_categories(scoring_df, model).select(
        LINE_ID, "category", "predicted_category"
    )


def _with_feature_terms(lines: DataFrame) -> DataFrame:
    """Add ``terms``: description tokens, supplier, log-binned amount and a non-zero litres flag."""
    tokens = F.split(F.lower(F.coalesce("description", F.lit(""))), r"\s+")
    features = {
        "supplier": F.col("supplier_id"),
        "amount": F.floor(2 * F.log2(1 + F.abs("amount"))),
        "litres": F.col("litres") != 0,
    }
    feature_terms = [
        F.concat_ws(" ", F.lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return lines.withColumn(
        "terms", F.concat(F.array_remove(tokens, ""), F.array(*feature_terms))
    )
