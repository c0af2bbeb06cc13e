"""Predict which open tickets will be settled by the next run."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exp, greatest, lit, log1p

from kerbwatch.operators.lifecycle import with_next_balance
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import KEY

# L2 regularization strength: the objective is mean log loss + REG_PARAM * sum of squared weights.
REG_PARAM = 0.0005

_INPUT_COLUMNS = ("is_camera_violation", "amount_due", "age_days")


@dataclass(frozen=True)
class SettlementModel:
    """A logistic regression on camera flag, ln(1 + balance) and ln(1 + age in days).

    If the training data has fewer than two classes, the model has no weights and predicts
    ``base_rate``: the only observed label, or None if there were no examples.
    """

    base_rate: float | None
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    def probability(self) -> Column:
        """Return the settlement probability for a row of :func:`get_open_tickets`."""
        if not self.weights:
            return lit(self.base_rate).cast("double")
        terms = (weight * feature for weight, feature in zip(self.weights, _features()))
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def get_open_tickets(snapshots: DataFrame) -> DataFrame:
    """Return tickets with a non-null key and a positive balance, adding ``age_days``.

    The age is 0 if it is unknown or the issue date is after the report date.
    """
    age = datediff("report_date", col("issue_date").cast("date"))
    is_open = col(KEY).isNotNull() & (col("amount_due") > 0)
    return snapshots.filter(is_open).withColumn("age_days", greatest(age, lit(0)))


def build_settlement_examples(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Label open tickets that appear in the next run; ``settled`` is 1 if nothing is due there."""
    open_tickets = get_open_tickets(with_next_balance(snapshots, calendar))
    label = (col("next_amount_due") <= 0).cast("int")
    return open_tickets.withColumn("settled", label).filter(col("settled").isNotNull())


def fit_settlement_model(
    examples: DataFrame, l2_penalty: float = REG_PARAM
) -> SettlementModel:
    """Fit the settlement model on all ``examples``.

    Balances and ages have low cardinality, so duplicate examples are aggregated into weighted rows.
    The optimum is unchanged, and each solver iteration scans that small table, not the full history.
    """
    weighted = checkpoint(examples.groupBy(*_INPUT_COLUMNS, "settled").count())
    total, settled = weighted.agg(
        F.sum("count"), F.sum(col("count") * col("settled"))
    ).first()
    if not total:
        return SettlementModel(None)
    if settled in (0, total):
        return SettlementModel(settled / total)
    estimator = LogisticRegression(
        labelCol="settled",
        weightCol="count",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-14,
        maxIter=500,
    )
    model = estimator.fit(
        weighted.withColumn("features", array_to_vector(array(*_features())))
    )
    return SettlementModel(
        settled / total, model.intercept, tuple(model.coefficients.tolist())
    )


def score_open_tickets(snapshot: DataFrame, model: SettlementModel) -> DataFrame:
    """Return each open ticket in ``snapshot`` with its balance and ``settle_probability``."""
    probability = model.probability().alias("settle_probability")
    return get_open_tickets(snapshot).select(KEY, "amount_due", probability)


def _features() -> list[Column]:
    return [
        col("is_camera_violation").cast("double"),
        log1p("amount_due"),
        log1p("age_days"),
    ]
