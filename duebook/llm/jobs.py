"""Jobs that run each operator on a full table from a corpus directory (see `tables`) with production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.chat import build_chat_examples
from duebook.llm.forest import find_near_duplicate_vectors
from duebook.llm.grading import score_quality, train_quality_model
from duebook.llm.interactions import audit_filter_orders, evaluate_filters
from duebook.llm.language import LanguageModel, identify_languages, train_language_model
from duebook.llm.minhash import find_near_duplicates
from duebook.llm.mixing import assign_round_robin_weights, plan_mix
from duebook.llm.pieces import Codec, encode
from duebook.llm.quality import apply_quality_rules
from duebook.llm.repair import apply_repairs, plan_repairs
from duebook.llm.repeats import (
    MIN_REPEAT_BYTES,
    MIN_PASSAGE_BYTES,
    find_repeats_by_length,
    bytes_outside_spans,
)
from duebook.llm.reputation import Rule, compute_host_reputation, classify_urls
from duebook.llm.tables import IS_HELD_OUT, IS_QUALITY_HELD_OUT, read_corpus, read_pages
from duebook.llm.toxicity import score_toxicity, train_toxicity_model
from duebook.operators.frames import project, summarise
from duebook.operators.joins import lookup

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# The audited filters reject texts that are short, repetitive, uppercase-heavy or contain markup, and duplicates.
AUDITED_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DEDUP_FILTER = "E"


def chat_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one training example per assistant turn in each conversation."""
    return build_chat_examples(read_corpus(spark, input_dir, "conversations"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized mix with round-robin source weights."""
    docs_df = read_corpus(spark, input_dir, "documents")
    plan_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, SOURCE_WEIGHTS))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. A page is `bad` if its document is labelled toxic or low quality."""
    labels_df = summarise(
        read_corpus(spark, input_dir, "labels"),
        ["doc_id"],
        bad="max(greatest(quality = 0, toxic = 1))",
    )
    pages_df = read_pages(spark, input_dir).drop("html")
    classified_df = classify_urls(
        pages_df,
        compute_host_reputation(lookup(pages_df, labels_df, ["doc_id"])),
        URL_RULES,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept after deduplication."""
    clustered_df = find_near_duplicates(read_corpus(spark, input_dir, "documents"))
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels."""
    docs_df = read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        docs_df, read_corpus(spark, input_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    )
    return project(
        score_toxicity(docs_df, model),
        "doc_id",
        held_out=IS_HELD_OUT,
        score="score",
        predicted="predicted",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the quality rules to each document. `base_failed` flags those that are too short or mostly repetition."""
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = apply_quality_rules(read_corpus(spark, input_dir, "documents"))
    base_failed = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    return project(
        evaluated_df,
        *base_columns,
        base_failed=base_failed,
        kept="kept",
        failed_rules="array_join(failed_rules, ',')",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much of each document is repeated elsewhere, at two minimum lengths.

    `n_removed`, `n_spans` and `kept_sha256` describe the removal of all repeats of at least 400 bytes. A passage of just
    over 50 words is shorter than that, so `n_passage_bytes`, `has_repeated_passage` and the remaining `text` use a
    stricter 250-byte threshold. If a span boundary splits a character, its remaining bytes are replaced with U+FFFD.
    """
    docs_df = read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    total_span_bytes = (
        "aggregate({}, 0L, (total, span) -> total + span.stop - span.start)".format
    )
    return project(
        find_repeats_by_length(
            docs_df, {"spans": MIN_REPEAT_BYTES, "passages": MIN_PASSAGE_BYTES}
        ),
        "doc_id",
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed=total_span_bytes("spans"),
        n_spans="bigint(size(spans))",
        kept_sha256=f"sha2({bytes_outside_spans('text', 'spans')}, 256)",
        n_passage_bytes=total_span_bytes("passages"),
        has_repeated_passage="size(passages) > 0",
        text=f"make_valid_utf8(string({bytes_outside_spans('text', 'passages')}))",
    )


def near_duplicate_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's near-neighbour count, its cluster and whether it is kept after deduplication."""
    clustered_df = find_near_duplicate_vectors(
        read_corpus(spark, input_dir, "embeddings")
    )
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


def document_tokens(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document, with a decode round-trip check and a parity check against `sentencepiece`."""
    encoded_df = encode(
        read_corpus(spark, input_dir, "documents"), load_codec(tokenizer_dir)
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's language from its text and, if available, its source page."""
    docs_df = read_corpus(spark, input_dir, "documents")
    model = train_language_model(docs_df.filter(f"NOT ({IS_HELD_OUT})"))
    predictions_df = identify_languages(docs_df, model, read_pages(spark, input_dir))
    return project(
        predictions_df, "doc_id", "language", "confidence", "kept", held_out=IS_HELD_OUT
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the `held_out` labels."""
    docs_df = read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    model = train_quality_model(
        docs_df,
        read_corpus(spark, input_dir, "labels").filter(f"NOT ({IS_QUALITY_HELD_OUT})"),
    )
    scored_df = score_quality(docs_df, model)
    return project(
        scored_df,
        "doc_id",
        held_out=IS_QUALITY_HELD_OUT,
        score="score",
        predicted="predicted",
    )


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the documents each of the five filters removes per language and order, including good and toxic ones."""
    flags_df = evaluate_filters(
        read_corpus(spark, input_dir, "documents"),
        AUDITED_FILTERS,
        DEDUP_FILTER,
        keep=["lang"],
    )
    label_aggs = {"is_good": "max(quality = 1)", "is_toxic": "max(toxic = 1)"}
    labelled_df = lookup(
        flags_df,
        summarise(read_corpus(spark, input_dir, "labels"), ["doc_id"], **label_aggs),
        ["doc_id"],
    )
    losses = {"good_lost": "is_good", "toxic_lost": "is_toxic"}
    return audit_filter_orders(
        labelled_df, [*AUDITED_FILTERS, DEDUP_FILTER], "lang", losses
    )


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove blank and duplicate turns from each conversation and fix its role order."""
    turns_df = read_corpus(spark, input_dir, "conversations")
    return apply_repairs(turns_df, plan_repairs(turns_df))


def build_language_model(spark: SparkSession, input_dir: str) -> LanguageModel:
    """Train a language identification model on all documents that have a `lang`."""
    return train_language_model(read_corpus(spark, input_dir, "documents"))


def load_codec(tokenizer_dir: str | None = None) -> Codec:
    """Load `SENTENCEPIECE_MODEL_FILE` from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Codec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )
