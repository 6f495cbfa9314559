"""Command-line interface: ``python -m holdfast train``, ``campaign`` and ``score``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from holdfast.defaults import FOREST_ROWS, HORIZON_DAYS, SEED
from holdfast.models.candidates import SavedModel, read_candidates
from holdfast.models.recipe import CATEGORICAL_ENCODINGS, Recipe
from holdfast.operators.gaps import RHYTHM_FEATURES
from holdfast.operators.labels import ANCHORS
from holdfast.operators.preprocessing import SCALINGS
from holdfast.plans.retention import customers_to_score, run_campaign, run_retention
from holdfast.schema import FEATURES
from holdfast.session import start_session
from holdfast.sources.tables import write_table


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and tune a model from order CSV files and write its reports. Rerun to resume."""
    run_retention(
        spark, options.csv_folder, options.output, **_build_run_settings(spark, options)
    )
    spark.read.parquet(f"{options.output}/reports/summary").show(vertical=True)


def campaign(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model, then list the active customers at risk of churn, with the reasons."""
    run_campaign(
        spark, options.csv_folder, options.output, **_build_run_settings(spark, options)
    )
    spark.read.parquet(f"{options.output}/campaign_list").orderBy(
        "campaign_rank"
    ).show()


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score and flag every customer of an order table with a trained model."""
    model = SavedModel(spark, options.model)
    customers = customers_to_score(
        spark.read.parquet(options.orders), model.description()[1]
    )
    write_table(model.predict(customers, options.threshold), f"{options.output}/scores")


def _build_run_settings(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    recipe = Recipe(
        features=tuple(dict.fromkeys([*options.features, *options.add_features])),
        scaling=options.scaling,
        encoding=options.encoding,
        forest_rows=options.forest_rows or None,
        seed=options.seed,
    )
    return {
        "horizon_days": options.horizon,
        "grid": options.grid and read_candidates(spark.read.parquet(options.grid)),
        "threshold": options.threshold,
        "recipe": recipe,
        "anchor": options.anchor,
    }


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    kwargs = {
        "nargs": "+",
        "choices": [*FEATURES, *RHYTHM_FEATURES],
        "metavar": "FEATURE",
    }
    add("csv_folder", help="folder of headered order CSV files")
    add("output", help="folder for the tables, the model and the reports")
    add("--horizon", type=int, default=HORIZON_DAYS, help="days until churn")
    add(
        "--anchor",
        choices=ANCHORS,
        default="last_order",
        help="where the horizon starts",
    )
    add(
        "--threshold",
        type=float,
        help="score from which to flag; the best-F1 one by default",
    )
    add("--grid", help="Parquet table of candidates; the full grid by default")
    add(
        "--features",
        **kwargs,
        default=FEATURES,
        help="the inputs; the snapshot's 19 by default",
    )
    add(
        "--add-features", **kwargs, default=(), help="more inputs, such as avg_gap_days"
    )
    add("--scaling", choices=SCALINGS, default="standard")
    add("--encoding", choices=CATEGORICAL_ENCODINGS, default="one_hot")
    add(
        "--forest-rows",
        type=int,
        default=FOREST_ROWS,
        help="customers per forest; 0 for all",
    )
    add("--seed", type=int, default=SEED)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer churn models on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    for command in (train, campaign):
        run_parser = subparsers.add_parser(command.__name__, help=command.__doc__)
        _add_run_options(run_parser)
        run_parser.set_defaults(command=command)

    score_parser = subparsers.add_parser("score", help=score.__doc__)
    score_parser.add_argument("model", help="the model folder of a training run")
    score_parser.add_argument("orders", help="Parquet table of orders")
    score_parser.add_argument("output", help="folder for the scores table")
    score_parser.add_argument(
        "--threshold", type=float, help="instead of the model's own"
    )
    score_parser.set_defaults(command=score)

    options = parser.parse_args(argv)
    options.command(SparkSession.getActiveSession() or start_session(), options)


if __name__ == "__main__":
    main()
