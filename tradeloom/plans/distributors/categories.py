"""Train a classifier on product master item names and predict a category for each sold item name."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    when,
)

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.execution import materialize
from tradeloom.functions.text import empty_to_null, upper_trim
from tradeloom.operators.shaping import union_by_name
from tradeloom.sinks.outputs import OutputFolder, generate_version_id
from tradeloom.sources.inputs import read_input

# Deterministic 3/16 test split: names whose SHA-256 starts with one of these digits are held out.
TEST_DIGITS = ("0", "1", "2")
NGRAM_LENGTH = 3
NUM_HASH_FEATURES = 1 << 14
SMOOTHING = 0.5


@job
def learned_item_category(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Predict a category for every item name in the product master or the sales data.

    The model is saved under ``item_category_model`` and the names are scored with the reloaded
    copy. The run reports its accuracy on the held-out names.
    """
    folder = OutputFolder(spark, output)
    sales_dfs = (
        read_input(spark, inputs, name)
        for name in ("distributor_rows", "order_reports")
    )
    names = materialize(
        build_labelled_names(read_input(spark, inputs, "product_master"), *sales_dfs),
        "names",
    )
    model_path = str(folder.path / "item_category_model" / generate_version_id())
    train(names.filter("name_role = 'train'")).save(model_path)

    scored = score(PipelineModel.load(model_path), names)
    accuracy = avg(expr("int(predicted_category = known_category)"))
    test_metrics = scored.filter("name_role = 'test'").agg(
        count("*").alias("test_names"), accuracy.alias("test_accuracy")
    )
    folder.report(
        "learned_item_category", model=model_path, **test_metrics.first().asDict()
    )
    return scored


def build_labelled_names(product_master: DataFrame, *sales_dfs: DataFrame) -> DataFrame:
    """Return each distinct normalized name with the category of its first master row and its ``name_role``."""
    sold_names = union_by_name(*(df.select("item_name") for df in sales_dfs)).distinct()
    names = (
        union_by_name(
            product_master.select("row_id", "item_name", "category"), sold_names
        )
        .groupBy(upper_trim("item_name").alias("item_name"))
        .agg(
            empty_to_null(upper_trim(min_by("category", "row_id"))).alias(
                "known_category"
            )
        )
        .filter("item_name != ''")
    )
    is_test = substring(sha2("item_name", 256), 1, 1).isin(*TEST_DIGITS)
    role = (
        when(isnull("known_category"), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return names.withColumn("name_role", role)


def train(training_df: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on character trigrams, which is single-pass, deterministic and robust to misspellings."""
    if training_df.isEmpty():
        raise InputError("the product master has no categorised name to learn from")
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(
        training_df.select("known_category", _character_ngrams().alias("grams"))
    )


def score(model: PipelineModel, names: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence``, using only ``item_name`` as input."""
    indexer, hashing_tf, classifier = model.stages
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    predictions = decoder.transform(
        classifier.transform(
            hashing_tf.transform(names.withColumn("grams", _character_ngrams()))
        )
    )
    confidence = array_max(vector_to_array(col("probability")))
    return predictions.select(
        *names.columns, "predicted_category", confidence.alias("confidence")
    )


def _character_ngrams() -> Column:
    """Extract n-grams of ``NGRAM_LENGTH`` characters from ``item_name``.

    Non-letters are collapsed to spaces because barcodes and sizes have no predictive value.
    """
    words = regexp_replace(concat(lit(" "), "item_name", lit(" ")), r"\P{L}+", " ")
    return regexp_extract_all(words, lit(f"(?=(.{{{NGRAM_LENGTH}}}))"))
