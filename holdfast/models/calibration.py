"""Isotonic calibration: the best-fitting non-decreasing mapping from scores to probabilities.

The pool adjacent violators algorithm (PAVA) merges adjacent scores into blocks until churn rates
increase. The result is independent of merge order, so each score range is pooled separately, and
the few remaining blocks are then pooled over progressively wider ranges. Scores are never rounded,
and a model's rows are never collected in one place.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import nan_to_null
from holdfast.functions.sql_text import quoted
from holdfast.operators.curves import score_counts
from holdfast.operators.ordering import RANGE_COLUMN, with_range_ids
from holdfast.operators.skew import broadcast_if_small
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import ship_package

# Number of adjacent ranges merged in each pass after the first.
_RANGE_BATCH_SIZE = 64

# Range join bins over [0, 1]: a score is compared only with the segments that overlap its bin.
_NUM_BINS = 1024


@dataclass(frozen=True)
class Calibration:
    """Per-group isotonic blocks: score range ``low`` to ``high``, ``churners`` and ``rows``."""

    blocks: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def fit(cls, scores: DataFrame, by: Sequence[str] = ()) -> "Calibration":
        """Fit on the rows that have both a score and a label, including duplicates."""
        ship_package(scores.sparkSession)
        initial_blocks = score_counts(scores, by).selectExpr(
            *by,
            "threshold AS low",
            "threshold AS high",
            "churners",
            "churners + others AS rows",
        )
        blocks, num_ranges = with_range_ids(
            initial_blocks, [*map(F.col, by), F.col("low")]
        )
        while True:
            blocks = blocks.groupBy(*by, RANGE_COLUMN).applyInArrow(
                _pool_adjacent_violators, blocks.schema
            )
            if num_ranges <= 1:
                return cls(blocks.drop(RANGE_COLUMN), tuple(by))
            blocks = blocks.withColumn(
                RANGE_COLUMN, F.expr(f"{RANGE_COLUMN} div {_RANGE_BATCH_SIZE}")
            )
            num_ranges /= _RANGE_BATCH_SIZE

    def save(self, path: str) -> None:
        """Save the blocks under ``path``."""
        write_table(self.blocks, f"{path}/blocks")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, by: Sequence[str] = ()
    ) -> "Calibration":
        """Load a calibration written by ``save``."""
        return cls(spark.read.parquet(f"{path}/blocks"), tuple(by))

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add ``probability``: constant within blocks, linear between them and clamped at the ends.

        The result is null for missing scores and for groups with no training data.
        """
        score = nan_to_null(F.col("score"))
        start = F.col("_start")
        stop = F.col("_stop")
        join_conditions = [
            *[F.col(name) == F.col(f"_{name}") for name in self.by],
            _score_bin(score) == F.col("_cell"),
            score.isNotNull() & (start.isNull() | (start <= score)),
            stop.isNull() | (score < stop),
        ]
        increment = F.when(
            F.col("_rise") > 0, F.col("_rise") * ((score - start) / (stop - start))
        )
        probability = (F.col("_level") + F.zeroifnull(increment)).alias("probability")
        joined = scores.join(
            broadcast_if_small(self._stretches()), join_conditions, "left"
        )
        return joined.select(*map(quoted, scores.columns), probability)

    def _stretches(self) -> DataFrame:
        """Return one row per segment (block or gap) and overlapping bin. Null means unbounded."""
        window = Window.partitionBy(*self.by).orderBy("low")
        churn_rate = F.col("churners") / F.col("rows")
        blocks_with_next = self.blocks.select(
            *[F.col(name).alias(f"_{name}") for name in self.by],
            churn_rate.alias("_level"),
            F.when(F.lag("low").over(window).isNotNull(), F.col("low")).alias("low"),
            "high",
            F.lead("low").over(window).alias("following"),
            (F.lead(churn_rate).over(window) - churn_rate).alias("rise"),
        )
        stack_expr = (
            "stack(2, low, nvl2(following, high, NULL), 0D, high, following, rise)"
        )
        segments = blocks_with_next.selectExpr(
            "*", f"{stack_expr} AS (_start, _stop, _rise)"
        )
        first_bin = _score_bin(F.zeroifnull("_start"))
        last_bin = _score_bin(F.coalesce("_stop", F.lit(1)))
        return (
            segments.filter("_rise IS NOT NULL")
            .withColumn("_cell", F.explode(F.sequence(first_bin, last_bin)))
            .drop("low", "high", "following", "rise")
        )


def _score_bin(score: Column) -> Column:
    return F.floor(F.least(F.greatest(score, F.lit(0)), F.lit(1)) * _NUM_BINS)


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge blocks until churn rates increase, using exact integer cross-multiplication."""
    pooled = []
    for block in blocks.sort_by("low").to_pylist():
        while pooled and (
            pooled[-1]["churners"] * block["rows"]
            >= block["churners"] * pooled[-1]["rows"]
        ):
            previous = pooled.pop()
            block |= {
                name: previous[name] + block[name] for name in ("churners", "rows")
            }
            block["low"] = previous["low"]
        pooled.append(block)
    return pa.Table.from_pylist(pooled, blocks.schema)
