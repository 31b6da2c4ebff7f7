"""Toxicity scoring using gradient-boosted trees over dense features (see `abuse`), with isotonic calibration.

In addition to a fixed list of insults, the features use a lexicon of words and stems learnt from the labels,
so abuse can be detected in any language. Training features use out-of-fold lexicons to avoid target leakage,
which would make the trees rely on the lexicon far more than is justified on unseen text. One fold is held out
from tree training for calibration.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit, xxhash64

from duebook.llm.abuse import INSULTS, features, normalize_words, count_terms
from duebook.llm.columns import pack_rows, named_struct, unpack_rows
from duebook.llm.tasks import as_text, apply_text_udf
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow
from duebook.operators.running import with_row_number
from duebook.sources.scratch import materialise, removing_steps

NUM_FOLDS = 4
# A term's weight is the toxic fraction of the texts containing it, smoothed with this many non-toxic pseudo-counts.
UNCERTAINTY_PENALTY = 2
MIN_TERM_WEIGHT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees and a calibration model. Without trees, every text is scored as `constant`."""

    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents that appear in `labels` (`doc_id`, `toxic` as 0 or 1).

    Samples at most `max_rows` documents by id hash and keeps every predictive term in the sample. Null labels
    and ids are ignored. Texts are deduplicated, and an id or text with several labels is toxic if any label is.
    Training and calibration each need one text per class. With fewer, the model has no trees and predicts the
    fraction of toxic texts, which is 0 if there are no documents or no labels.
    """
    with removing_steps(docs.sparkSession):
        doc_labels = summarise(
            labels.dropna(subset=["doc_id", "toxic"]),
            ["doc_id"],
            label="max(double(toxic <> 0))",
        )
        sampled_labels = doc_labels.orderBy(
            xxhash64(lit(seed), "doc_id"), "doc_id"
        ).limit(max_rows)
        texts = project(docs, "doc_id", text="coalesce(text, '')").join(
            broadcast(sampled_labels), "doc_id"
        )
        sample = materialise(
            with_columns(
                summarise(texts, ["text"], label="max(label)"),
                draw=f"xxhash64({seed}, text)",
            )
        )

        n_toxic, n_clean = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if min(n_toxic, n_clean) < 2:
            return ToxicityModel({}, constant=n_toxic / max(n_toxic + n_clean, 1))
        # Assign stratified folds round-robin so that the training and calibration sets each contain both classes.
        row_numbers = with_row_number(
            sample.select("label", "draw").distinct(), "label", ["draw"], "turn"
        )
        sample = with_columns(
            follow(sample, row_numbers, ["label", "draw"]),
            fold=f"int((turn - 1) % {NUM_FOLDS})",
        )
        *out_of_fold_lexicons, lexicon = _train_lexicons(sample)
        features_df = materialise(
            _with_features(sample, out_of_fold_lexicons).drop("text")
        )
        train_df = features_df.filter("fold > 0")
        calibration_df = features_df.filter("fold = 0")
        gbt_model = GBTClassifier(
            maxIter=num_trees, maxDepth=3, stepSize=0.2, maxBins=64, seed=seed
        ).fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        )
        return ToxicityModel(
            lexicon, gbt_model, isotonic.fit(gbt_model.transform(calibration_df))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each `text`, and `predicted`: 1 if `score >= threshold`, else 0.

    The score depends only on the text, so identical texts get the same score. Null text is treated as empty,
    long texts are never truncated, and empty input produces empty output.
    """
    packed = pack_rows(docs, text="text", fold="0")
    if model.trees is None:
        scored = with_columns(packed, score=f"{model.constant!r}D")
    else:
        scored = model.calibration.transform(
            model.trees.transform(_with_features(packed, [model.lexicon]))
        )
    return unpack_rows(
        scored,
        expr(named_struct(score="score", predicted=f"int(score >= {threshold!r}D)")),
    )


def _with_features(
    texts: DataFrame, lexicons: Sequence[Mapping[str, float]]
) -> DataFrame:
    """Add a `features` vector for each text, using the lexicon at index `fold`."""
    feature_array = apply_text_udf(
        texts,
        lambda text, fold: features(as_text(text), lexicons[fold]),
        "ARRAY<DOUBLE>",
        "fold",
    )
    return texts.withColumn("features", array_to_vector(feature_array))


def _train_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by one trained on all folds."""
    terms = sample.select(
        "label",
        "fold",
        explode(
            apply_text_udf(sample, _extract_candidate_terms, "ARRAY<STRING>")
        ).alias("term"),
    )
    weight_exprs = [
        f"count_if(fold <> {k} AND label = 1) / (count_if(fold <> {k}) + {UNCERTAINTY_PENALTY})"
        for k in range(NUM_FOLDS + 1)
    ]
    term_weights = summarise(
        terms, ["term"], weights=f"array({', '.join(weight_exprs)})"
    )
    # Safe to collect: each selected term occurs in at least two toxic texts of the bounded sample.
    selected_terms = term_weights.filter(
        f"array_max(weights) >= {MIN_TERM_WEIGHT}"
    ).collect()
    return [
        {
            row.term: row.weights[k]
            for row in selected_terms
            if row.weights[k] >= MIN_TERM_WEIGHT
        }
        for k in range(NUM_FOLDS + 1)
    ]


def _extract_candidate_terms(text: bytes) -> list[str]:
    """Return a text's distinct terms, or none if it contains a known insult, which alone explains its label."""
    words, stems = count_terms(normalize_words(as_text(text))[0])
    return [*words, *stems] if INSULTS.isdisjoint(words) else []
