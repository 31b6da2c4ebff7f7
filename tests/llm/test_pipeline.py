from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from duebook.llm.jobs import build_language_model, load_codec
from duebook.llm.pieces import decode
from tests.building import make_df, rows
from tests.llm import brute_force
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample, tmp_path
):
    # Synthetic documents built from non-overlapping slices of the sample's English vocabulary.
    english_words = (
        word
        for doc in sample("documents")
        if doc["lang"] == "en"
        for word in doc["text"].split()
    )
    vocabulary = list(
        dict.fromkeys(
            word for word in english_words if word.isalpha() and word.islower()
        )
    )
    shared_passage, *unique_texts = (
        " ".join(vocabulary[start : start + 100]) for start in range(0, 4100, 100)
    )
    texts = dict(enumerate(unique_texts[:38])) | {
        50: unique_texts[0],
        51: replace_random_words(unique_texts[1], 0, 1),
        52: f"{unique_texts[38]}\n{shared_passage}",
        53: f"{shared_passage} {unique_texts[39]}",
        54: None,
        55: "",
        56: "совсем другой язык и алфавит",
    }
    records = [
        (n, text, None, "large" if n > 3 else None, None) for n, text in texts.items()
    ]
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, records + records[5:6])
    )

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], sample_dir).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    _, language_filtered_df, deduplicated_df, spans_removed_df, mixed_df, tokens_df = (
        results
    )

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert [n for (n,) in rows(language_filtered_df, "doc_id")] == sorted(
        [*range(38), 5, 50, 51, 52, 53]
    )
    assert [n for (n,) in rows(deduplicated_df, "doc_id")] == [*range(38), 52, 53]
    expected_texts = dict(enumerate(unique_texts[:38])) | {
        52: f"{unique_texts[38]}\n",
        53: f" {unique_texts[39]}",
    }
    assert rows(spans_removed_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]
    copy_counts = Counter(n for (n,) in rows(mixed_df, "doc_id"))
    assert [copy_counts[n] for n in range(4)] == [3] * 4 and copy_counts.total() == 40
    assert all(
        len(brute_force.split_words(text)) == 100 for (text,) in rows(mixed_df, "text")
    )
    assert rows(decode(tokens_df, load_codec()), "doc_id", "text") == rows(
        mixed_df, "doc_id", "text"
    )


def test_downstream_stages_handle_nulls_duplicates_and_long_text(spark, sample_dir):
    docs = make_documents_df(
        spark,
        [None, "", generate_text(1, 60_000), "twice", "twice"],
        ids=[1, 2, None, 3, 3],
    )
    ids_by_stage = [
        [n for (n,) in rows(stage(spark, docs, sample_dir), "doc_id")]
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert ids_by_stage == [
        [None, 1, 2, 3],
        [None, 3, 3],
        [None, 3, 3],
        [None, 1, 2, 3, 3],
    ]


@pytest.fixture
def unlabelled_dir(spark, sample_dir, tmp_path) -> str:
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").filter("doc_id < 200")
    docs.drop("lang").selectExpr("*", "string(NULL) AS lang").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.read.parquet(f"{sample_dir}/pages.parquet").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    return str(tmp_path)


def test_run_preserves_mix_order_and_cleans_up_intermediate_checkpoints(
    spark, sample_dir, unlabelled_dir, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "60",
        }
    )
    original_mix_sources = corpus_pipeline.mix_sources
    mix_order = []

    def spy_mix_sources(*args):
        mixed_df = original_mix_sources(*args)
        mix_order.extend(row.doc_id for row in mixed_df.collect())
        return mixed_df

    monkeypatch.setattr(corpus_pipeline, "mix_sources", spy_mix_sources)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    tokens_df = corpus_pipeline.run(
        spark, unlabelled_dir, build_language_model(spark, sample_dir)
    )
    assert [n for _, n in rows(tokens_df, "position", "doc_id")] == mix_order and len(
        mix_order
    ) > 100
    assert len({tuple(position[:2]) for (position,) in rows(tokens_df, "position")}) > 2
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_run_raises_on_missing_tokenizer_or_language_labels(spark, unlabelled_dir):
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, "no such corpus", tokenizer_dir=unlabelled_dir)
    with pytest.raises(ValueError, match="knows no language"):
        corpus_pipeline.run(spark, unlabelled_dir)


def test_run_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "pages"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.isEmpty() and "token_ids" in tokens_df.columns
