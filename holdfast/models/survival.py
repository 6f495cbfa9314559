"""Survival regression for the time until a customer's next order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS
from holdfast.functions.times import elapsed_days
from holdfast.models.inputs import (
    count_training_rows,
    repartition_deterministically,
    input_vector,
)
from holdfast.models.linear import LinearModel
from holdfast.models.linear_training import as_linear_model
from holdfast.operators.preprocessing import Preprocessor
from holdfast.sources.workspace import materialize


def with_time_to_event(
    customers: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``observed`` and ``duration_days`` from cutoff to next order, or the horizon if none."""
    days_to_next_order = elapsed_days(F.col("cutoff"), F.col("next_order_date"))
    return customers.withColumns(
        {
            "observed": F.col("next_order_date").isNotNull(),
            "duration_days": F.coalesce(days_to_next_order, F.lit(float(horizon_days))),
        }
    )


@dataclass(frozen=True)
class RepurchaseModel:
    """A Weibull accelerated failure time model: log time-to-event is linear in the features."""

    log_wait: LinearModel
    scale: float

    @classmethod
    def fit(cls, train: DataFrame) -> "RepurchaseModel":
        """Fit on ``with_time_to_event`` output, treating rows with no order as right-censored."""
        train = materialize(train)
        num_rows = count_training_rows(train)
        preprocessor = Preprocessor.fit(train)
        encoded = preprocessor.encode(
            train, ["customer_id", "duration_days", "observed"]
        )
        examples = repartition_deterministically(encoded, num_rows).select(
            "duration_days", F.col("observed").cast("double"), input_vector()
        )
        aft_model = AFTSurvivalRegression(
            labelCol="duration_days", censorCol="observed"
        ).fit(examples)
        linear_model = as_linear_model(
            preprocessor, aft_model.coefficients.toArray(), aft_model.intercept
        )
        return cls(linear_model, aft_model.scale)

    def with_chances(self, customers: DataFrame, horizons: Sequence[int]) -> DataFrame:
        """Add ``no_order_<days>``, the probability of no order within each horizon, in days."""
        log_duration = F.col("log_odds")
        survival_probs = {
            f"no_order_{days}": F.exp(
                -F.exp((F.log(F.lit(days)) - log_duration) / self.scale)
            )
            for days in horizons
        }
        return (
            self.log_wait.score(customers)
            .withColumns(survival_probs)
            .drop("log_odds", "score")
        )
