"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All but the
last preserve the input columns. The first stage drops rows with a null ``doc_id`` or no letters in the
text, and deduplicates by id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tradeloom.llm.decontamination import decontaminate
from tradeloom.llm.jaccard_join import drop_near_duplicates
from tradeloom.llm.jobs import SOURCE_WEIGHTS, store_and_digest
from tradeloom.llm.language_id import fit_text_model, filter_languages
from tradeloom.llm.mixing import SourceMix, round_robin_weights
from tradeloom.llm.tables import materialize_and_release_shuffle, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages."""
    return filter_languages(
        docs, fit_text_model(read_table(spark, sf_dir, "documents")), host=col("source")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    clean_df = decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return (
        clean_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else clean_df
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to match the target source weights. Upsampled copies keep their original id."""
    return SourceMix(docs, round_robin_weights(*SOURCE_WEIGHTS)).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write token ids to a token store and return each row's offset and checksum, read back from the store."""
    return store_and_digest(docs, store)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_target_weights),
    ("token_store", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing token ids to the new directory ``store`` (scratch by default)."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize_and_release_shuffle(stage(spark, docs, sf_dir), name)
    return write_token_ids(spark, docs, sf_dir, store)
