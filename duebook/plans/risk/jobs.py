"""Entry points for the risk models.

Each job trains on the examples before `split`, saves the model in `output_dir`, and scores the examples
on or after `split`. With `refit=False`, it scores them with the previously saved model instead.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from duebook.clock import AS_OF
from duebook.plans.risk import classifier, features
from duebook.sources.scratch import materialise
from duebook.sources.warehouse import Warehouse

TRAIN_TEST_SPLIT_DATE = date(2021, 7, 1)


def _load_or_fit_model(
    warehouse: Warehouse,
    name: str,
    refit: bool,
    examples: DataFrame,
    outcome: str,
    feature_count: int,
) -> LogisticRegressionModel:
    if not refit:
        return classifier.load(warehouse, name)
    model = classifier.fit(examples, outcome, feature_count)
    classifier.save(warehouse, name, model)
    return model


def bounce_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    split: date = TRAIN_TEST_SPLIT_DATE,
    refit: bool = True,
) -> DataFrame:
    """Predict each loan's monthly direct debit bounce probability (`risk`) from payment history, to target reminders."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    examples = materialise(
        features.build_debit_examples(warehouse.read("loan_entries"))
    )
    training = examples.filter(examples.obs_month < f"{split:%Y%m}")
    model = _load_or_fit_model(
        warehouse,
        "bounce_risk_model",
        refit,
        training,
        "bounced",
        len(features.BOUNCE_FEATURES),
    )
    return classifier.score(
        model,
        examples.filter(examples.obs_month.between(f"{split:%Y%m}", f"{as_of:%Y%m}")),
        "risk",
    )


def approval_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    split: date = TRAIN_TEST_SPLIT_DATE,
    refit: bool = True,
) -> DataFrame:
    """Predict each application's disbursal probability (`chance`), to prioritise processing.

    Features are credit scores, income, requested amount and tenure, age and job type.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    examples = materialise(
        features.build_application_examples(warehouse.read("lapp_meta"), as_of)
    )
    training = examples.filter(
        (examples.applied_on < split) & examples.outcome.isNotNull()
    )
    model = _load_or_fit_model(
        warehouse,
        "approval_model",
        refit,
        training,
        "outcome",
        len(features.APPROVAL_FEATURES),
    )
    return classifier.score(
        model,
        examples.filter(examples.applied_on >= split).drop("applied_on"),
        "chance",
    )
