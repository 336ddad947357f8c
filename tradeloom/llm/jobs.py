"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text). Each job reads only the tables it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tradeloom.execution import create_scratch_folder
from tradeloom.llm.chat import format_conversations
from tradeloom.llm.decontamination import find_contamination
from tradeloom.llm.importance import fit_importance, resample
from tradeloom.llm.jaccard_join import JaccardJoin
from tradeloom.llm.language_id import fit_text_model, identify_languages, is_accepted
from tradeloom.llm.mixing import SourceMix, round_robin_weights
from tradeloom.llm.neighbours import build_forest, search_forest
from tradeloom.llm.substring_dedup import remove_duplicate_spans
from tradeloom.llm.tables import sample_labelled_docs, read_table
from tradeloom.llm.token_store import write_token_store
from tradeloom.llm.toxicity import fit_toxicity, score_toxicity
from tradeloom.llm.web_pages import declared_language, host_of, visible_text

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_NAME = "byte_bpe_50k.json"


def stored_token_digests(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a store, then read them back and return each one's offset and checksum."""
    return store_and_digest(
        read_table(spark, inputs, "documents"), store, tokenizer_file
    )


def store_and_digest(
    docs: DataFrame, store: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token store and return each document's offset, token count and checksum.

    ``store`` defaults to a scratch folder, and ``tokenizer_file`` to the tokenizer in ``TOKENIZER_DIR``.
    """
    store = store or str(create_scratch_folder(docs.sparkSession, "token-store"))
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    stored_docs = write_token_store(docs, store, tokenizer_file).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, inputs: str) -> DataFrame:
    """Report how many words of each document match the benchmark, with a count and digest of the matched items."""
    matches = find_contamination(
        read_table(spark, inputs, "documents"), read_table(spark, inputs, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return matches.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def repeated_passage_removal(spark: SparkSession, inputs: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and hash each document's remaining text."""
    deduped = remove_duplicate_spans(
        read_table(spark, inputs, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("kept_text", lit("")), r"[\t-\r ](?:[\t-\r ]++|(?<! ))", " "
        )
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, inputs: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, inputs, "documents")
    model = fit_toxicity(
        docs, read_table(spark, inputs, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, inputs: str) -> DataFrame:
    """Transitively group documents whose five-word shingles have a Jaccard similarity of at least 80%."""
    groups = JaccardJoin(read_table(spark, inputs, "documents")).components()
    return groups.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(
    spark: SparkSession, inputs: str, every: int = 20, k: int = 20
) -> DataFrame:
    """For each embedding whose id is divisible by ``every``, find its ``k`` nearest neighbours by inner product."""
    vectors = read_table(spark, inputs, "embeddings")
    return search_forest(
        build_forest(vectors), vectors.filter(col("vec_id") % every == 0), k
    )


def corpus_languages(spark: SparkSession, inputs: str) -> DataFrame:
    """Identify the language of every document and web page, and flag predictions confident enough to accept.

    The text model is trained on the documents' ``lang``. Pages use their declared language and URL host as
    additional evidence; documents use only their source. Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs = read_table(spark, inputs, "documents")
    pages = read_table(spark, inputs, "pages").select(
        "page_id",
        visible_text("html").alias("text"),
        host_of("url").alias("source"),
        declared_language("html").alias("declared"),
    )
    texts = docs.select("doc_id", "text", "source").unionByName(
        pages, allowMissingColumns=True
    )
    evidence = {"host": col("source"), "declared": col("declared")}
    predictions = identify_languages(
        texts, fit_text_model(docs), ("doc_id", "page_id"), **evidence
    )
    return predictions.withColumn("accepted", is_accepted())


def chat_windows(spark: SparkSession, inputs: str, budget: int = 1024) -> DataFrame:
    """Format every conversation as training windows of whole turns, with their loss masks."""
    return format_conversations(read_table(spark, inputs, "conversations"), budget)


def quality_selection(
    spark: SparkSession, inputs: str, share: float = 0.8, max_target_rows: int = 50_000
) -> DataFrame:
    """Rank all documents by similarity to those labelled high quality, and select the fraction ``share``.

    The target model is fitted on at most ``max_target_rows`` high-quality documents outside the 20% holdout set.
    """
    docs = read_table(spark, inputs, "documents")
    target_ids = (
        read_table(spark, inputs, "labels")
        .filter((col("quality") == 1) & ~_is_held_out())
        .select("doc_id")
    )
    model = fit_importance(
        sample_labelled_docs(docs, target_ids, max_target_rows), docs
    )
    return resample(docs, model, share=share).withColumn("held_out", _is_held_out())


def source_mix(spark: SparkSession, inputs: str) -> DataFrame:
    """Plan a source mix 1.5 times the size of the corpus, with at most two copies of each document."""
    plan = SourceMix(
        read_table(spark, inputs, "documents"), round_robin_weights(*SOURCE_WEIGHTS)
    ).plan()
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
