"""Language identification that combines a text model with the declared language and a host prior.

    posterior(language) ~ P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over hashed byte trigrams. The reliability of declared languages is
estimated from the corpus. The host prior is estimated from the host's other texts and smoothed
hierarchically: host toward site, site toward domain suffix, and suffix toward the whole corpus and
the language of the suffix's country. The text likelihood dominates for long texts, while short
texts depend more on the declared language and the prior.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    nullif,
    struct,
    transform,
    when,
    zip_with,
)

from tradeloom.execution import materialize
from tradeloom.llm.tables import (
    materialize_and_release_shuffle,
    deduplicate_by_id,
    uniform,
)
from tradeloom.llm.texts import Texts, apply_text_udf, slices, segment_sums, text_bytes
from tradeloom.llm.web_pages import site_of, suffix_of

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Country-code TLDs grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "id": "id",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "ao br pt",
    "ru": "ru",
    "tr": "tr",
    "zh": "cn tw",
}

_NGRAM_BYTES = 3
_BUCKET_BITS = 16
# Translation table: lowercase ASCII letters, keep non-ASCII bytes and map everything else to 0.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
# Fraction of each language's probability mass that is spread uniformly over all trigrams.
_SMOOTHING = 0.02


@dataclass
class TextModel:
    """Log probabilities of trigram buckets per language. The last language, ``und``, has a uniform distribution."""

    languages: list[str]
    log_chances: np.ndarray

    def log_likelihoods(self, texts: Texts) -> pa.Array:
        """Return each text's log-likelihood per language, or null for a text without letters.

        Scores are divided by three because each byte appears in three trigrams.
        """
        buckets, bounds = _trigrams(texts)
        sums = (
            np.stack(
                [segment_sums(row.take(buckets), bounds) for row in self.log_chances],
                axis=1,
            )
            / _NGRAM_BYTES
        )
        offsets = pa.array(
            np.arange(len(texts) + 1, dtype=np.int32) * len(self.languages)
        )
        return pa.ListArray.from_arrays(
            offsets, sums.ravel(), mask=pa.array(sums[:, -1] == 0)
        )


def fit_text_model(examples: DataFrame, rows_per_language: int = 5_000) -> TextModel:
    """Fit the trigram model on about ``rows_per_language`` full documents per ``lang``, sampled by id hash.

    Unlabelled rows are ignored. A model fitted on no examples classifies every text as ``und``.
    """
    examples = examples.select("doc_id", "lang", "text").filter(
        col("lang") != UNDETERMINED
    )
    doc_counts = dict(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    lang_id = _index_of(languages, col("lang"))
    fraction = get(
        _double_array(
            rows_per_language / doc_counts[language] for language in languages
        ),
        lang_id,
    )
    sample = examples.filter(uniform("sample", "doc_id") < fraction).select(
        lang_id.alias("language"), text_bytes()
    )
    partial_counts = sample.mapInArrow(
        _count_trigrams, "language int, bucket long, count long"
    )
    table = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages) + 1, 1 << _BUCKET_BITS))
    counts[table["language"].to_numpy(), table["bucket"].to_numpy()] = table[
        "count"
    ].to_numpy()
    counts[-1], counts[:, 0] = 1, 0
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / counts.shape[1]).astype(
        np.float32
    )
    log_probs[:, 0] = 0
    return TextModel([*languages, UNDETERMINED], log_probs)


def identify_languages(
    rows: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    host: Column | None = None,
    declared: Column | None = None,
    parent_weight: float = 10.0,
) -> DataFrame:
    """Return each row's ``keys``, most likely ``language``, ``confidence`` and text-only ``text_language``.

    ``host`` is a host name or any other origin, and ``declared`` is a language code. At each level of
    the prior, the parent level contributes a pseudo-count of ``parent_weight`` texts. Only scores are
    shuffled, never text, and each host's votes are pre-aggregated before the shuffle.

    A text that is null, has no letters or matches no known language is ``und``. A text without letters
    has confidence 0 and does not contribute to the prior. Rows without a host are treated as a single
    host. A null or unknown declared language is ignored. Ties are broken by language code, duplicate
    rows are preserved, long texts are not truncated, and other columns are ignored.
    """
    languages = model.languages
    scored = rows.select(
        struct(*keys).alias("keys"),
        coalesce(lit(None) if host is None else host.cast("string"), lit("")).alias(
            "host"
        ),
        _index_of(
            languages[:-1], lit(None).cast("string") if declared is None else declared
        ).alias("declared"),
        apply_text_udf(model.log_likelihoods, "array<double>").alias("of_text"),
    )
    zero_votes = _double_array([0] * len(languages))
    scored = _with_softmax(scored, "of_text", "votes").withColumn(
        "votes", coalesce("votes", zero_votes)
    )
    scored = materialize(scored, "language-scores")
    joined = scored.join(
        materialize(_host_evidence(scored, languages, parent_weight), "host-priors"),
        "host",
    )
    prior = _smooth_votes(col("host_votes"), col("votes"), col("prior"), parent_weight)
    declared_log_odds = _declared_language_log_odds(scored, len(languages))
    joined = joined.withColumn(
        "of_all",
        transform(
            zip_with(
                "of_text",
                prior,
                lambda log_likelihood, prob: log_likelihood + log(prob),
            ),
            lambda score, index: score
            + when(index == col("declared"), declared_log_odds).otherwise(0.0),
        ),
    )
    return _with_softmax(joined, "of_all", "posterior").select(
        "keys.*",
        _most_likely_language(languages, "posterior").alias("language"),
        coalesce(array_max("posterior"), lit(0.0)).alias("confidence"),
        _most_likely_language(languages, "of_text").alias("text_language"),
    )


def is_accepted(
    min_confidence: float = 0.5, wanted: Sequence[str] | None = None
) -> Column:
    """Return a predicate for ``identify_languages`` rows in an allowed language with at least ``min_confidence``.

    The allowed languages are those in ``wanted``, or all known languages by default.
    """
    is_allowed = (
        col("language") != UNDETERMINED
        if wanted is None
        else col("language").isin(*wanted)
    )
    return is_allowed & (col("confidence") >= min_confidence)


def filter_languages(
    docs: DataFrame, model: TextModel, condition: Column | None = None, **kwargs
) -> DataFrame:
    """Deduplicate documents (``deduplicate_by_id``) and drop those that fail ``condition``, keeping the schema."""
    docs = deduplicate_by_id(docs)
    rejected = identify_languages(docs, model, **kwargs).filter(
        ~(is_accepted() if condition is None else condition)
    )
    return docs.join(
        materialize_and_release_shuffle(rejected.select("doc_id"), "rejected-ids"),
        "doc_id",
        "left_anti",
    )


def _host_evidence(
    scored: DataFrame, languages: list[str], parent_weight: float
) -> DataFrame:
    """Return each host's vote totals and the ``prior`` derived from its site, its suffix and the corpus."""

    def sum_votes(rows: DataFrame, votes_col: str, *keys: str) -> DataFrame:
        sums = array(*(F.sum(col(votes_col)[i]) for i in range(len(languages))))
        return rows.groupBy(*keys).agg(
            sums.alias(f"{keys[-1]}_votes" if keys else "votes")
        )

    hosts = sum_votes(scored, "votes", "host").withColumns(
        {"site": site_of("host"), "suffix": suffix_of("host")}
    )
    hosts = materialize(hosts, "host-votes")
    sites = materialize(sum_votes(hosts, "host_votes", "suffix", "site"), "site-votes")
    suffixes = materialize(sum_votes(sites, "site_votes", "suffix"), "suffix-votes")
    corpus_prior = (
        np.array(
            [
                votes or 0
                for votes in sum_votes(suffixes, "suffix_votes").first()["votes"]
            ]
        )
        + 1.0
    )
    corpus_prior /= corpus_prior.sum()
    prior = _double_array(corpus_prior)
    for language in COUNTRY_SUFFIXES.keys() & languages:
        country_prior = _double_array(
            (corpus_prior + np.equal(languages, language)) / 2
        )
        prior = when(
            col("suffix").isin(COUNTRY_SUFFIXES[language].split()), country_prior
        ).otherwise(prior)
    for level, child_level in (("suffix", "site"), ("site", "host")):
        prior = _smooth_votes(
            col(f"{level}_votes"), col(f"{child_level}_votes"), prior, parent_weight
        )
    hierarchy = hosts.join(sites, ["suffix", "site"]).join(suffixes, "suffix")
    return hierarchy.select("host", "host_votes", prior.alias("prior"))


def _smooth_votes(
    votes: Column, held_out_votes: Column, parent_prior: Column, parent_weight: float
) -> Column:
    """Return a level's leave-one-out vote distribution, smoothed toward ``parent_prior``."""
    other_votes = zip_with(
        votes,
        held_out_votes,
        lambda count, held_out: greatest(count - held_out, lit(0.0)),
    )
    totals = array_repeat(_array_sum(other_votes) + parent_weight, F.size(votes))
    counts = zip_with(
        other_votes, parent_prior, lambda count, prob: count + parent_weight * prob
    )
    return zip_with(counts, totals, lambda count, total: count / total)


def _declared_language_log_odds(scored: DataFrame, n_languages: int) -> float:
    """Estimate from the text votes the log odds of declaring the correct language over a given incorrect one."""
    declared_rows = scored.filter("declared IS NOT NULL AND of_text IS NOT NULL")
    count, expected_matches = declared_rows.agg(
        F.count("*"), F.sum(get("votes", "declared"))
    ).first()
    reliability = ((expected_matches or 0) + 9) / (count + 10)
    return float(np.log(reliability / (1 - reliability) * max(1, n_languages - 1)))


def _with_softmax(rows: DataFrame, logits: str, output_col: str) -> DataFrame:
    size = F.size(logits)
    exps = zip_with(
        logits,
        array_repeat(array_max(logits), size),
        lambda x, max_logit: exp(x - max_logit),
    )
    probs = zip_with(
        output_col,
        array_repeat(_array_sum(col(output_col)), size),
        lambda x, total: x / total,
    )
    return rows.withColumn(output_col, exps).withColumn(output_col, probs)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _double_array(values: Iterable[float]) -> Column:
    return array(*(lit(float(value)) for value in values)).cast("array<double>")


def _index_of(names: list[str], name: Column) -> Column:
    return (
        nullif(array_position(lit(names).cast("array<string>"), name), lit(0)) - 1
    ).cast("int")


def _most_likely_language(languages: list[str], scores_col: str) -> Column:
    best_index = (array_position(scores_col, array_max(scores_col)) - 1).cast("int")
    return coalesce(get(lit(languages), best_index), lit(UNDETERMINED))


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's hash bucket and the per-text offsets. Trigrams without letters map to bucket 0."""
    padding = _NGRAM_BYTES - 1
    codes = np.insert(
        texts.codes(_LETTERS), np.repeat(texts.bounds, padding), 0
    ).tobytes()
    ngrams = np.ndarray(
        len(codes) - padding, "<u4", codes + b"\0", strides=(1,)
    ) << np.uint32(8)
    ngrams *= np.uint32(0x9E3779B1)
    ngrams >>= np.uint32(32 - _BUCKET_BITS)
    return ngrams.astype(np.intp), texts.bounds + padding * np.arange(len(texts.bounds))


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[np.int32, np.ndarray] = {}
    for batch in batches:
        lang_ids = batch[0].to_numpy()
        for lang_id in np.unique(lang_ids):
            for _, texts in slices(batch[1].filter(pa.array(lang_ids == lang_id))):
                counts[lang_id] = counts.get(lang_id, 0) + np.bincount(
                    _trigrams(texts)[0], minlength=1 << _BUCKET_BITS
                )
    for lang_id, hist in counts.items():
        buckets = np.flatnonzero(hist)
        yield pa.record_batch(
            {
                "language": np.full(len(buckets), lang_id),
                "bucket": buckets,
                "count": hist[buckets],
            }
        )
