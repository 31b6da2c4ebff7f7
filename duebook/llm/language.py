"""Language identification by Bayesian fusion of a document's text, markup and URL.

    posterior(language) = normalise(host prior * P(declared language | language) * P(text | language))

The text likelihood comes from naive Bayes over letter trigrams. A host's prior is the language distribution of
its other documents, smoothed towards that of its registered domain, which is in turn smoothed towards that of its
suffix. A suffix's own prior is the corpus distribution, weighted towards its country's language. The reliability of
declared languages is also estimated from the corpus. As a result, the text likelihood dominates for long texts, while
short texts depend more on the other signals.
"""

import sys
import unicodedata
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duebook.functions.text import is_in, literal
from duebook.llm.addresses import (
    PARENT_LEVELS,
    get_level_hierarchy,
    extract_hostname,
    with_domain_levels,
)
from duebook.llm.columns import join_results, let, pack_rows
from duebook.llm.tasks import (
    as_text,
    materialise_with_cleanup,
    limit_arrow_batch_size,
    apply_text_udf,
    texts_to_bytes,
)
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow, lookup, missing_from
from duebook.sources.scratch import materialise

# Language code for text in none of the model's languages. Its trigram distribution is uniform.
UNDETERMINED = "und"

# Country-code TLDs, keyed by the country's main language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
COUNTRY_PRIOR_ODDS = 20
# Weight of the parent level in a prior, as an equivalent number of documents.
PRIOR_PSEUDOCOUNT = 10

MAX_LANGUAGES = 256
_BUCKET_BITS = 16
# Fraction of each language's probability mass spread uniformly over all trigrams, to cover unseen ones.
_SMOOTHING_ALPHA = 0.1
# Each letter appears in three trigrams, so they carry a third of the evidence of independent trigrams.
_TRIGRAM_OVERLAP = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_LETTER = np.array(
    [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in range(sys.maxunicode + 1)
    ]
)

_DOCUMENT_SOURCE_KEY = "struct(doc_id AS id, source, xxhash64(text) AS content)"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with one row of log-odds by trigram bucket per language. The last language is `UNDETERMINED`."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return each language's log-likelihood relative to `UNDETERMINED`, or None if the text has no letters."""
        buckets = _hash_trigrams(text)
        return (
            self.weights.take(buckets, axis=1).sum(axis=1, dtype=np.float64)
            / _TRIGRAM_OVERLAP
            if len(buckets)
            else None
        )


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model on `text` trigram counts per `lang`, for up to `MAX_LANGUAGES` languages. Nulls are ignored."""
    texts_df = labelled_df.filter(
        f"lang <> {literal(UNDETERMINED)} AND text IS NOT NULL"
    ).select("lang", "text")
    if texts_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    limit_arrow_batch_size(texts_df.sparkSession)
    partial_counts_df = texts_df.mapInArrow(
        _count_trigrams, "lang STRING, bucket BIGINT, n BIGINT"
    )
    # Collects at most one row per language and bucket, regardless of corpus size.
    totals = summarise(partial_counts_df, ["lang", "bucket"], n="sum(n)").toArrow()

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages) + 1, 1 << _BUCKET_BITS))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()], counts[-1] = (
        totals["n"].to_numpy(),
        1,
    )
    odds = (1 - _SMOOTHING_ALPHA) * counts / counts.mean(
        axis=1, keepdims=True
    ) + _SMOOTHING_ALPHA
    return LanguageModel((*languages, UNDETERMINED), np.log(odds).astype(np.float32))


def extract_declared_language(html: str) -> str:
    """Return a SQL expression for the lowercase primary language tag of a page's `<html>` element, null if absent."""
    pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    return f"nullif(lower(regexp_extract({html}, {literal(pattern)}, 1)), '')"


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    pages_df: DataFrame | None = None,
    accept: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Add `language`, its posterior probability as `confidence`, and `kept` to each (`doc_id`, `source`, `text`) row.

    `pages_df` (`doc_id`, `url`, `html`) holds the source pages; if an id has several, the smallest URL is used.
    A document without a URL uses its `source` as the host. A document is kept if its language is in `accept`
    (default: all the model's languages) with at least `min_confidence`. Text that is null or has no letters is
    `UNDETERMINED` with confidence 0. Ties go to the smallest language code. Duplicate rows count once and get the
    same result. Texts are never truncated, and empty input gives empty output.
    """
    return join_results(
        docs_df,
        _DOCUMENT_SOURCE_KEY,
        materialise_with_cleanup(
            docs_df.sparkSession,
            lambda: _predict_languages(
                docs_df, model, pages_df, accept, min_confidence
            ),
        ),
    )


def filter_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    pages_df: DataFrame | None = None,
    accept: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the input rows that `identify_languages` marks as `kept`, unchanged.

    Raises `ValueError` if the model has no languages and the input is not empty, since every row would be dropped.
    """
    if model.languages == (UNDETERMINED,) and not docs_df.isEmpty():
        raise ValueError(
            "The model knows no language. Train it on documents that have a text and a lang."
        )

    def find_rejected_keys() -> DataFrame:
        return (
            _predict_languages(docs_df, model, pages_df, accept, min_confidence)
            .filter("NOT kept")
            .select("key")
        )

    return missing_from(
        pack_rows(docs_df, key=_DOCUMENT_SOURCE_KEY),
        materialise_with_cleanup(docs_df.sparkSession, find_rejected_keys),
        ["key"],
    ).select("row.*")


def _predict_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    pages_df: DataFrame | None,
    accept: Collection[str] | None,
    min_confidence: float,
) -> DataFrame:
    signals_df = materialise(_collect_language_signals(docs_df, model, pages_df))
    languages_expr = f"array({', '.join(map(literal, model.languages))})"
    num_other_languages = max(len(model.languages) - 1, 1)
    declared_index = f"int(array_position({languages_expr}, declared)) - 1"
    agreement = f"get(votes, {declared_index})"
    reliability = signals_df.selectExpr(
        f"(coalesce(sum({agreement}), 0) + 2) / (count({agreement}) + 3)"
    ).first()[0]

    # Leave-one-out: subtract the document's contribution from its host's totals to avoid counting its text twice.
    prior = f"greatest(host_votes[i] - vote, 0) + {PRIOR_PSEUDOCOUNT} * prior[i]"
    markup_likelihood = f"CASE WHEN i = {declared_index} THEN {reliability!r}D WHEN {declared_index} >= 0 THEN {(1 - reliability) / num_other_languages!r}D ELSE 1 END"
    posteriors_df = project(
        lookup(signals_df, _compute_host_priors(signals_df, model.languages), ["host"]),
        "key",
        posterior=_normalize_weights(
            f"transform(votes, (vote, i) -> vote * ({prior}) * {markup_likelihood})"
        ),
    )
    best_language = f"get({languages_expr}, int(array_position(posterior, array_max(posterior))) - 1)"
    predictions_df = project(
        posteriors_df,
        "key",
        language=f"nvl({best_language}, {literal(UNDETERMINED)})",
        confidence="nvl(array_max(posterior), 0)",
    )
    is_accepted = is_in(
        "language", [*(model.languages[:-1] if accept is None else accept), None]
    )
    return with_columns(
        predictions_df,
        kept=f"coalesce({is_accepted} AND confidence >= {min_confidence!r}D, false)",
    )


def _collect_language_signals(
    docs_df: DataFrame, model: LanguageModel, pages_df: DataFrame | None
) -> DataFrame:
    """Return the `host`, `declared` language and text likelihoods (`votes`, summing to 1) for each distinct `key`."""
    keyed_df = project(docs_df, "text", key=_DOCUMENT_SOURCE_KEY)
    scored_df = keyed_df.select(
        "key",
        apply_text_udf(keyed_df, model.log_likelihoods, "ARRAY<DOUBLE>").alias("logs"),
    ).distinct()
    if pages_df is None:
        pages_df = project(
            docs_df.limit(0), "doc_id", url="string(NULL)", html="string(NULL)"
        )
    first_page = f"min(struct(url IS NULL, url, {extract_declared_language('html')} AS declared))"
    return project(
        lookup(
            scored_df,
            summarise(pages_df, ["doc_id"], page=first_page),
            {"doc_id": "key.id"},
        ),
        "key",
        host=f"coalesce(nullif({extract_hostname('page.url')}, ''), key.source, '')",
        declared="page.declared",
        votes=_normalize_weights(
            let("transform(logs, x -> exp(x - most))", most="array_max(logs)")
        ),
    )


def _compute_host_priors(signals_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each `host` with its summed document likelihoods (`host_votes`) and the `prior` from its domain."""

    def sum_votes(df: DataFrame, keys: list[str], weight: str) -> DataFrame:
        sums = ", ".join(f"sum(votes[{i}] * {weight})" for i in range(len(languages)))
        return summarise(df, keys, votes=f"array({sums})", n=f"sum(n * {weight})")

    counts_by_level = {
        "host": materialise(
            with_domain_levels(
                sum_votes(
                    with_columns(signals_df.dropna(subset="votes"), n="1"),
                    ["host"],
                    "1",
                )
            )
        )
    }
    for level, parent in PARENT_LEVELS.items():
        # Cap each child's contribution to its parent at the weight of `PRIOR_PSEUDOCOUNT` + 1 documents.
        counts_by_level[parent] = sum_votes(
            counts_by_level[level],
            get_level_hierarchy(parent),
            f"{PRIOR_PSEUDOCOUNT + 1} / ({PRIOR_PSEUDOCOUNT} + n)",
        )

    smoothed_prior = f"zip_with(votes, prior, (v, p) -> (v + {PRIOR_PSEUDOCOUNT} * p) / (n + {PRIOR_PSEUDOCOUNT}))"
    country_matches = [
        is_in(
            "substring_index(suffix, '.', -1)", COUNTRY_SUFFIXES.get(language, [None])
        )
        for language in languages
    ]
    country_weighted_prior = f"zip_with(prior, array({', '.join(country_matches)}), (p, home) -> p * IF(home, {COUNTRY_PRIOR_ODDS}, 1))"
    priors_df = with_columns(
        counts_by_level["web"],
        prior=f"array_repeat({1 / len(languages)!r}D, {len(languages)})",
    )
    for level, parent in reversed(PARENT_LEVELS.items()):
        priors_df = follow(
            counts_by_level[level],
            project(priors_df, parent, prior=smoothed_prior),
            [parent],
        )
        if level == "suffix":
            priors_df = project(
                priors_df,
                *counts_by_level[level].columns,
                prior=_normalize_weights(country_weighted_prior),
            )
    return project(priors_df, "host", "prior", host_votes="votes")


def _normalize_weights(weights: str) -> str:
    return let(
        "transform(parts, x -> x / whole)",
        parts=weights,
        whole="aggregate(parts, 0D, (sum, x) -> sum + x)",
    )


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of the lowercased trigram centred on each letter. All non-letters map to one symbol."""
    code_points = np.frombuffer(
        f" {as_text(text).lower()} ".encode("utf-32-le"), np.uint32
    )
    is_letter = _IS_LETTER.take(code_points)
    code_points = code_points * is_letter
    hashes = (
        (code_points[:-2] * _HASH_MULTIPLIER + code_points[1:-1]) * _HASH_MULTIPLIER
        + code_points[2:]
    ) * _HASH_MULTIPLIER
    return hashes[is_letter[1:-1]] >> np.uint32(32 - _BUCKET_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = texts_to_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = np.bincount(
                np.concatenate([_hash_trigrams(text) for text in texts])
            )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )
