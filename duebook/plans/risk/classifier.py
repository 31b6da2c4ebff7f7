"""Train, persist and apply logistic regression models on a `features` array of doubles."""

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from duebook.operators.frames import project
from duebook.sources.warehouse import Warehouse

_REG_PARAM = 0.02
_TOLERANCE = 1e-4


def fit(
    examples: DataFrame, label_column: str, feature_count: int
) -> LogisticRegressionModel:
    """Fit a model of the probability that the binary `label_column` is 1.

    One all-zero example per class is added as a prior, so a new loan portfolio with no history,
    or with only one class, still yields a model that predicts moderate probabilities.
    """
    prior = project(
        examples.sparkSession.range(2, numPartitions=1),
        label="id",
        features=f"array_repeat(0D, {feature_count})",
    )
    training = project(examples, "features", label=label_column).unionByName(prior)
    estimator = LogisticRegression(
        family="binomial", regParam=_REG_PARAM, tol=_TOLERANCE
    )
    return estimator.fit(training.withColumn("features", array_to_vector("features")))


def score(
    model: LogisticRegressionModel, examples: DataFrame, output_column: str
) -> DataFrame:
    """Return the examples with `features` replaced by the positive-class probability in `output_column`."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *examples.drop("features").columns,
        vector_to_array("probability")[1].alias(output_column),
    )


def save(warehouse: Warehouse, name: str, model: LogisticRegressionModel) -> None:
    """Save a model to the warehouse as the current version of `name`."""
    folder = f"_models/{name}/{uuid4().hex}"
    with warehouse.release(name, folder):
        model.save(f"{warehouse.output_dir}/{folder}")


def load(warehouse: Warehouse, name: str) -> LogisticRegressionModel:
    """Load the latest model saved under `name`."""
    folder = warehouse.position(name)
    if folder is None:
        raise LookupError(f"{name} has not been fitted in {warehouse.output_dir}")
    return LogisticRegressionModel.load(f"{warehouse.output_dir}/{folder}")
