import pytest
from pyspark.sql import functions as F

from holdfast.operators import curves, segments
from holdfast.plans.reports import write_quality_reports
from holdfast.sources.tables import write_csv, write_table
from tests.builders import NAN, make_df
from tests.comparison import assert_rows

SCORES = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 1),
    (0.4, 0),
    (0.3, 0),
    (0.2, 0),
    (0.1, 1),
]
SCORES_BY_MODEL = {
    "plain": [*SCORES, (NAN, 1), (None, 0), (0.95, None), (0.95, 2)],
    "tied": [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)],
    "nobody left": [(0.0, 0), (-0.0, 0), (0.4, 0)],
    "all left": [(0.2, 1), (0.7, 1)],
    "pending": [(0.5, None)],
}
GROUP_KEYS = ["model"]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (model, *row)
        for model, model_rows in SCORES_BY_MODEL.items()
        for row in model_rows
    ]
    return make_df(spark, "model string, score double, churn int", rows)


@pytest.fixture(scope="module")
def counts(scores):
    return curves.threshold_counts(scores, GROUP_KEYS)


def test_average_precision_treats_tied_scores_as_one_threshold(counts):
    assert_rows(
        curves.ranking_metrics(counts, GROUP_KEYS),
        [
            ("plain", 8, 0.5, 35 / 48, 10.5 / 16),
            ("tied", 4, 0.5, 0.75, 0.5),
            ("nobody left", 3, 0.0, 0.0, None),
            ("all left", 2, 1.0, 1.0, None),
        ],
    )


def test_ranking_metrics_are_invariant_to_increasing_score_transform(scores, counts):
    transformed = curves.threshold_counts(
        scores.withColumn("score", F.exp(40 * F.col("score"))), GROUP_KEYS
    )
    assert_rows(
        curves.ranking_metrics(transformed, GROUP_KEYS),
        curves.ranking_metrics(counts, GROUP_KEYS),
    )


def test_best_f1_breaks_ties_by_lowest_threshold(counts):
    assert_rows(
        curves.best_f1_summary(counts, GROUP_KEYS).select("model", "threshold", "f1"),
        [
            ("plain", 0.6, 0.75),
            ("tied", 0.3, 2 / 3),
            ("nobody left", 0.0, 0.0),
            ("all left", 0.2, 1.0),
        ],
    )


def test_threshold_for_precision_handles_non_monotonic_precision(counts):
    assert_rows(
        curves.threshold_for_precision(counts, GROUP_KEYS, 0.75),
        [
            ("plain", 0.6, 4, 0.75, 0.75),
            ("tied", 0.9, 1, 1.0, 0.5),
            ("nobody left", None, 0, 0.0, 0.0),
            ("all left", 0.2, 2, 1.0, 1.0),
        ],
    )


def test_prediction_is_null_when_score_or_threshold_is_missing(scores, counts):
    predictions = curves.apply_thresholds(
        scores, curves.best_f1_summary(counts, GROUP_KEYS), GROUP_KEYS
    )
    assert_rows(
        predictions.filter("prediction IS NULL").select("model", "score", "threshold"),
        [("plain", None, 0.6), ("plain", None, 0.6), ("pending", 0.5, None)],
    )


def test_per_class_report_includes_observed_or_predicted_classes(counts):
    report = curves.per_class_report(
        curves.best_f1_summary(counts, GROUP_KEYS), GROUP_KEYS
    )
    single_class_report = report.filter(
        "model LIKE '%left' AND entry IN ('0', '1', 'macro avg')"
    )
    assert_rows(
        single_class_report.select("model", "entry", "f1", "support"),
        [
            ("all left", "1", 1.0, 2),
            ("all left", "macro avg", 1.0, 2),
            ("nobody left", "0", 0.0, 3),
            ("nobody left", "1", 0.0, 0),
            ("nobody left", "macro avg", 0.0, 3),
        ],
    )


def test_segments_require_min_support_and_top_bottom_can_overlap(spark):
    scores_by_city = {
        "P": SCORES * 2,
        "": [(0.1, 1)] * 3 + [(0.1, 0)] * 7,
        "R": [(0.9, 0)] * 10,
        "S": [(0.9, 1)] * 9,
        None: [(0.9, 1)] * 10,
    }
    rows = [
        (city, *row) for city, city_rows in scores_by_city.items() for row in city_rows
    ]
    scored = make_df(spark, "city string, score double, churn int", rows)
    threshold = make_df(spark, "threshold double", [(0.6,)])
    metrics = segments.compute_segment_metrics(scored, threshold, [], ["city"])
    assert_rows(
        metrics.select(
            "segment_rank", "segment", "support", "pr_auc", "precision", "f1"
        ),
        [
            (1, "P", 16, 35 / 48, 0.75, 0.75),
            (2, "", 10, 0.3, 0.0, 0.0),
            (3, "R", 10, 0.0, 0.0, 0.0),
        ],
    )
    assert segments.select_top_bottom_segments(metrics).count() == 6


def read_csv(spark, path, schema):
    return spark.read.csv(
        path, schema, header=True, escape='"', multiLine=True, nullValue="\0"
    )


def test_rerun_overwrites_reports_and_empty_reports_keep_schema(
    spark, scores, tmp_path
):
    segmented = scores.withColumns({"device_type": F.lit("Mobile"), "city": F.lit("P")})
    write_quality_reports(segmented.union(segmented), GROUP_KEYS, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/city_report").count() == 1

    summary = write_quality_reports(
        segmented.filter("model = 'tied'"), GROUP_KEYS, str(tmp_path)
    )
    assert_rows(summary.select("model", "support"), [("tied", 4)])
    assert_rows(read_csv(spark, f"{tmp_path}/summary_csv", summary.schema), summary)
    city_report = spark.read.parquet(f"{tmp_path}/city_report")
    assert city_report.isEmpty() and "pr_auc" in city_report.columns
    assert spark.read.parquet(f"{tmp_path}/skipped_segments").count() == 2
    assert spark.read.parquet(f"{tmp_path}/pr_curve").count() == 4


@pytest.mark.parametrize("name", ["orders.csv", "partners.txt"])
def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError, match=name):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    texts = [None, "", " padded ", 'a, "b"', "two\nlines", "back\\slash", "İ😀"]
    report = make_df(
        spark, "rank int, city string", list(enumerate(texts)) + [(None, "x")]
    )
    write_csv(report, str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), report.schema), report)
