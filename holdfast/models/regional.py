"""A logistic regression for each large city, with a shared fallback model for the rest."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.models.linear import LinearModel
from holdfast.models.linear_training import fit_logistic_per_group
from holdfast.operators.curves import class_counts
from holdfast.operators.skew import lookup_join

MIN_CLASS_SIZE = 50

_SHARED_SCOPE = "shared"


@dataclass(frozen=True)
class CityModels:
    """Linear models keyed by ``scope``: either a single city or the shared fallback."""

    models: LinearModel

    @classmethod
    def fit(
        cls, train: DataFrame, min_class_size: int = MIN_CLASS_SIZE
    ) -> "CityModels":
        """Fit the shared model on all rows, and one per city with enough rows in both classes."""
        large_cities = (
            train.groupBy(_city_scope().alias("scope"))
            .agg(*class_counts())
            .filter(F.least("churners", "others") >= min_class_size)
            .select("scope")
        )
        city_scoped = train.withColumn("scope", _city_scope())
        scoped_train = lookup_join(
            city_scoped, large_cities, ["scope"], "left_semi"
        ).unionByName(train.withColumn("scope", F.lit(_SHARED_SCOPE)))
        fitted = fit_logistic_per_group(scoped_train, ["scope"])
        return cls(LinearModel(fitted.terms.drop("c_value"), ("scope",)))

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``score`` and ``own_model``, which is true if a city-specific model was used."""
        scopes = self.models.terms.select(
            "scope", F.lit(True).alias("own_model")
        ).distinct()
        city_scoped = customers.withColumn("scope", _city_scope())
        joined = lookup_join(city_scoped, scopes, ["scope"], "left")
        has_city_model = F.col("own_model").isNotNull()
        routed = joined.withColumns(
            {
                "own_model": has_city_model,
                "scope": F.when(has_city_model, F.col("scope")).otherwise(
                    _SHARED_SCOPE
                ),
            }
        )
        return self.models.score(routed).select(
            *customers.columns, "own_model", "score"
        )


def _city_scope() -> Column:
    return F.concat(F.lit("city="), "city")
