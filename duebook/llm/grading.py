"""Quality classifier: histogram gradient-boosted trees (see `boosting`) on full-text features (see `text_statistics`).

Executors extract features from a bounded sample of the labelled texts, and the trees are fitted on the resulting small
matrix. The model is then serialised with the tasks, which score texts in batches. Scoring requires no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from duebook.llm.boosting import GradientBoosting, TreeEnsemble
from duebook.llm.columns import with_struct_fields
from duebook.llm.tasks import limit_arrow_batch_size, apply_text_udf, texts_to_bytes
from duebook.llm.text_statistics import STATISTIC_NAMES, statistics
from duebook.operators.frames import project, summarise
from duebook.operators.joins import restrict

MAX_TRAINING_ROWS = 50_000


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: GradientBoosting = GradientBoosting(),
    seed: int = 0,
) -> TreeEnsemble:
    """Fit a tree ensemble on the documents labelled in `labels_df` (`doc_id`, `quality` as 0 or 1).

    At most `max_rows` documents are sampled by a hash of the id, so the model does not depend on row order.
    Null labels and ids are ignored, and null text is treated as empty. Duplicate texts count once, and an id or
    text with several labels is positive only if all of them are. Training on a single class gives every text the
    same score; with no labels or no documents, that score is 0.5.
    """
    doc_labels_df = summarise(
        labels_df.dropna(subset=["doc_id", "quality"]),
        ["doc_id"],
        label="min(int(quality <> 0))",
    )
    matched_labels_df = restrict(
        doc_labels_df, docs_df.select("doc_id").distinct(), ["doc_id"]
    )
    sampled_labels_df = matched_labels_df.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_rows)
    texts_df = project(docs_df, "doc_id", text="coalesce(text, '')").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    features_column = apply_text_udf(texts_df, statistics, "ARRAY<DOUBLE>").alias(
        "values"
    )
    features_df = texts_df.select(
        "label", xxhash64("text").alias("content"), features_column
    )
    # Ids may not be unique, so apply the row limit to the texts as well.
    sample = (
        summarise(features_df, ["content", "values"], label="min(label)")
        .orderBy("content")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        pc.list_flatten(sample["values"]).to_numpy().reshape(-1, len(STATISTIC_NAMES))
    )
    return boosting.fit(features, sample["label"].to_numpy())


def score_quality(
    docs_df: DataFrame, model: TreeEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add a quality `score` from 0 (worst) to 1 for each full `text`, and `predicted`: 1 if >= `threshold`, else 0.

    The score depends only on the text, so identical texts and duplicate rows get the same score. Null text is treated
    as empty, and empty text is scored normally. Time and memory are linear in text length. Empty input gives empty output.
    """
    limit_arrow_batch_size(docs_df.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array(
            list(map(statistics, texts_to_bytes(texts))), np.float64
        ).reshape(-1, len(STATISTIC_NAMES))
        scores = model.probabilities(features)
        return pa.record_batch(
            {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}
        ).to_struct_array()

    return with_struct_fields(
        docs_df,
        arrow_udf(score_batch, "score DOUBLE, predicted INT")(
            col("text").cast("string")
        ),
    )
