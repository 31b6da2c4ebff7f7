"""Build a tokenised training mix from raw documents: `spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR`.

Each stage reads the previous stage's output and is checkpointed as Parquet under `spark.checkpoint.dir` before the
next starts, so losing an executor recomputes at most part of one stage. A checkpoint is deleted once the next one
is written. All stages but the last preserve their input columns. Null values and duplicate rows are allowed, texts
are never truncated for length, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from duebook.llm.jobs import SOURCE_WEIGHTS, build_language_model, load_codec
from duebook.llm.language import LanguageModel, filter_languages
from duebook.llm.minhash import drop_near_duplicates
from duebook.llm.mixing import assign_round_robin_weights, mix_sources, with_positions
from duebook.llm.pieces import Codec, encode
from duebook.llm.repeats import MIN_PASSAGE_BYTES, remove_repeats
from duebook.llm.tables import read_corpus, read_pages
from duebook.llm.tasks import materialise_with_cleanup
from duebook.session import build_session
from duebook.sources.scratch import removing_steps


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents not confidently classified as one of the model's languages, including null and empty texts.

    If `model` is omitted, one is trained on the corpus's `lang` column. Raises `ValueError` if that has no labels.
    """
    return filter_languages(
        docs, model or build_language_model(spark, sf_dir), read_pages(spark, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the lowest id in each group. Texts without words are retained."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once, then drop documents left empty."""
    deduplicated_df = remove_repeats(docs, MIN_PASSAGE_BYTES)
    return deduplicated_df.filter("text <> ''").withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Texts without words are excluded."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, codec: Codec | None = None
) -> DataFrame:
    """Replace each text with verified token ids (no tokens for null) and add the row's `position` in the mix."""
    return encode(with_positions(docs), codec or load_codec()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    languages: LanguageModel | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    When the result is sorted by `position`, every prefix is a representative mix. The tokenizer is loaded first to
    fail fast if it is missing.
    """
    stage_kwargs = {
        keep_known_languages: {"model": languages},
        tokenise: {"codec": load_codec(tokenizer_dir)},
    }
    return _run_stages(
        [partial(stage, **stage_kwargs.get(stage, {})) for _, stage in STAGES],
        spark,
        sf_dir,
    )


def _run_stages(
    stages: Sequence[Callable[..., DataFrame]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run the stages recursively, so that each checkpoint is deleted once the next stage is materialised."""
    if not stages:
        return read_corpus(spark, sf_dir, "documents")
    return materialise_with_cleanup(
        spark,
        lambda: stages[-1](spark, _run_stages(stages[:-1], spark, sf_dir), sf_dir),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus's documents into a tokenised training mix."
    )
    parser.add_argument("corpus_dir", help="the folder with the corpus tables")
    parser.add_argument("output_dir", help="a new folder for the token ids")
    parser.add_argument(
        "--labelled-dir", help="another corpus folder, to learn the languages from"
    )
    parser.add_argument(
        "--tokenizer-dir",
        help="the folder with the SentencePiece model (default: TOKENIZER_DIR)",
    )
    arguments = parser.parse_args()
    session = build_session()
    learnt = (
        build_language_model(session, arguments.labelled_dir)
        if arguments.labelled_dir
        else None
    )
    with removing_steps(session):
        run(
            session, arguments.corpus_dir, learnt, arguments.tokenizer_dir
        ).write.parquet(arguments.output_dir)
