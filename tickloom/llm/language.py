"""Language identification by Bayesian fusion of text, markup and URL evidence.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

Priors are smoothed hierarchically (host towards domain, domain towards suffix, suffix towards
corpus), so a host with few pages backs off to the broader levels. These priors, and the
reliability of each declared language, are estimated by summing text-only probabilities (``votes``)
over the corpus. The sums are leave-one-out: a page's own votes are excluded when it is classified.
The text likelihood dominates for long texts; the other evidence resolves short and ambiguous ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    exp,
    first,
    greatest,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tickloom.functions.columns import named
from tickloom.llm.documents import doc_key, null_to_empty, without
from tickloom.llm.spans import let
from tickloom.llm.trigrams import UNKNOWN, TrigramModel, score_texts
from tickloom.runtime import ScratchTables, broadcast_if_small, materialize

MIN_CONFIDENCE = 0.65

# Smoothing strength: the weight of the parent level's prior, as a pseudo-count of pages.
_PRIOR_PAGES = 10.0
# Prior probability that a declared language or a country suffix is correct, before corpus updates.
_MARKUP_TRUST, _SUFFIX_TRUST = 0.9, 0.7

# Country suffixes and the language that most of their sites use.
_SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Maximum length of a valid hostname. The limit also bounds the size of broadcast rows.
_MAX_HOST_CHARS = 253

_LEVELS = ("suffix", "domain", "host", "declared")
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    max_logit = array_max(logits)
    return _normalize_weights(
        let(
            max_logit, lambda max_logit: transform(logits, lambda x: exp(x - max_logit))
        )
    )


def _aggregate_votes(scored: DataFrame, languages: int) -> DataFrame:
    """Sum the votes by ``level`` and ``name``, including a total for the whole corpus."""
    names = {level: col(level) for level in _LEVELS} | {"corpus": lit("all")}
    levels = (
        struct(*named(level=lit(level), name=name)) for level, name in names.items()
    )
    return (
        scored.select("votes", inline(array(*levels)))
        .filter(col("name") != "")
        .groupBy("level", "name")
        .agg(array(*(F.sum(col("votes")[i]) for i in range(languages))).alias("total"))
    )


def _smooth_prior(level: str, prior: Column) -> Column:
    """Update the prior with the votes of the other pages that share this page's ``level`` value."""
    other_votes = zip_with(
        coalesce(f"{level}_total", "votes"),
        "votes",
        lambda total, own_vote: greatest(total - own_vote, lit(0.0)),
    )
    return _normalize_weights(
        zip_with(other_votes, prior, lambda n, prob: n + _PRIOR_PAGES * prob)
    )


def _apply_language_hint(
    prior: Column, languages: Column, hint: Column, weight: float
) -> Column:
    """Shift a ``weight`` fraction of the prior to the hinted language, if the model supports it."""

    def interpolate(language: Column, prob: Column) -> Column:
        return (1 - weight) * prob + when(language == hint, weight).otherwise(0.0)

    return _normalize_weights(zip_with(languages, prior, interpolate))


def _posterior(languages: Column, corpus_prior: Column) -> Column:
    suffix_map = map_from_arrays(
        lit([*_SUFFIX_LANGUAGES]), lit([*_SUFFIX_LANGUAGES.values()])
    )
    prior = _apply_language_hint(
        corpus_prior, languages, try_element_at(suffix_map, "suffix"), _SUFFIX_TRUST
    )
    for level in ("suffix", "domain", "host"):
        prior = _smooth_prior(level, prior)
    declared_probs = _smooth_prior(
        "declared",
        _apply_language_hint(corpus_prior, languages, col("declared"), _MARKUP_TRUST),
    )
    markup_likelihood = zip_with(
        declared_probs,
        corpus_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    context_weights = zip_with(
        prior, markup_likelihood, lambda prob, likelihood: prob * likelihood
    )
    return _normalize_weights(
        zip_with(
            context_weights, "by_text", lambda weight, likelihood: weight * likelihood
        )
    )


def fuse_evidence(
    evidence: DataFrame, model: TrigramModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Classify rows of ``key``, ``text``, ``declared`` (a language code) and ``host`` by language.

    Returns each row's ``key``, the most probable ``lang``, its ``confidence``, the text-only
    prediction ``text_lang``, and ``accepted``. A row is accepted if its text contains letters, its
    language is not ``und`` and its confidence is at least ``min_confidence``.

    Null or empty evidence and overlong hosts are ignored. A row without text is classified from
    the remaining evidence but is not accepted. Text is never truncated. Ties resolve to ``und``
    first, then by name. Duplicate rows each contribute votes and get the same result. Empty input
    gives empty output. Other columns are ignored.
    """
    host = when(length("host") <= _MAX_HOST_CHARS, col("host")).otherwise("")
    rows = evidence.select(
        "key",
        "text",
        null_to_empty("declared").alias("declared"),
        host.alias("host"),
        regexp_extract(host, r"(?:^|\.)([^.]+\.[^.]+)$", 1).alias("domain"),
        regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
    )
    n_languages = len(model.languages)
    votes = when(col("has_letters"), col("by_text")).otherwise(lit([0.0] * n_languages))
    languages = lit(model.languages)

    def get_top_language(probs_column: str) -> Column:
        return languages[array_position(probs_column, array_max(probs_column)) - 1]

    with ScratchTables() as scratch:
        scored = score_texts(rows, model).withColumn(
            "by_text", _softmax(col("text_scores"))
        )
        scored = scratch.store(scored.drop("text_scores")).withColumn("votes", votes)
        totals = scratch.store(_aggregate_votes(scored, n_languages))
        summary = totals.groupBy("level").agg(count("*").alias("names"), first("total"))
        level_stats = {
            level: (n_names, total) for level, n_names, total in summary.collect()
        }
        page_counts = (
            [n + 1 for n in level_stats["corpus"][1]]
            if level_stats
            else [1.0] * n_languages
        )
        corpus_prior = lit([n / sum(page_counts) for n in page_counts])

        for level in _LEVELS:
            level_totals = totals.filter(col("level") == level).select("name", "total")
            # For broadcast sizing, a row of totals counts as one narrow row per 16 languages.
            effective_rows = (
                level_stats[level][0] * -(-n_languages // 16)
                if level in level_stats
                else 0
            )
            level_totals = broadcast_if_small(
                level_totals.toDF(level, f"{level}_total"), effective_rows
            )
            scored = scored.join(level_totals, level, "left")
        predictions = scored.withColumn(
            "posterior", _posterior(languages, corpus_prior)
        ).select(
            "key",
            get_top_language("posterior").alias("lang"),
            array_max("posterior").alias("confidence"),
            get_top_language("by_text").alias("text_lang"),
            "has_letters",
        )
        predictions = materialize(predictions)
    is_confident = (col("lang") != UNKNOWN) & (col("confidence") >= min_confidence)
    return predictions.withColumn("accepted", col("has_letters") & is_confident).drop(
        "has_letters"
    )


def identify_pages(
    pages: DataFrame, model: TrigramModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Run :func:`fuse_evidence` for each ``page_id``, using only its ``url`` and ``html``."""
    host = regexp_extract("url", r"://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    evidence = pages.select(
        col("page_id").alias("key"),
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        lower(regexp_extract("html", _HTML_LANG_PATTERN, 1)).alias("declared"),
        lower(host).alias("host"),
    )
    return fuse_evidence(evidence, model, min_confidence).withColumnRenamed(
        "key", "page_id"
    )


def identify_documents(
    docs: DataFrame, model: TrigramModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Run :func:`fuse_evidence` for each ``doc_key``, using only its ``text`` and ``source``.

    Plain text has no declared language, and ``source`` is used as the host.
    """
    evidence = docs.select(
        doc_key().alias("key"),
        "text",
        lit("").alias("declared"),
        col("source").alias("host"),
    )
    return fuse_evidence(evidence, model, min_confidence).withColumnRenamed(
        "key", "doc_key"
    )


def keep_languages(
    docs: DataFrame,
    model: TrigramModel,
    allowed_languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows accepted as one of ``allowed_languages`` (any by default), unchanged."""
    is_allowed = col("lang").isin(
        list(model.languages if allowed_languages is None else allowed_languages)
    )
    predictions = identify_documents(docs, model, min_confidence)
    return without(docs, predictions.filter(~(col("accepted") & is_allowed)))
