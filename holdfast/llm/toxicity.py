"""Score document toxicity with a convolutional network and filter with per-language thresholds.

The network is trained on a bounded sample of labelled documents, using only their words as input.
Thresholds are calibrated on a histogram of all labelled documents' scores. Scoring and filtering
run as one narrow transformation, so texts are never shuffled, regardless of the rejection rate.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.stored_arrays import load_arrays, save_arrays
from holdfast.llm.text_cnn import NetworkSettings, TextNetwork, word_buckets
from holdfast.llm.texts import make_text_udf
from holdfast.operators.skew import fits_broadcast, lookup_join
from holdfast.sources.workspace import materialize

THRESHOLD = 0.7

# Minimum labelled documents per class for a language to get its own threshold.
MIN_CLASS_DOCUMENTS = 20

_THRESHOLD_STEPS = 100
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the number of documents and total words in the training sample.

    Documents are sampled in id hash order, and included whole if they fit the remaining word budget.
    """

    documents: int = 8_000
    words: int = 6_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with the id hashes and out-of-fold scores of its training sample.

    The network partly memorizes the ``sampled`` documents, which would bias the thresholds.
    Calibration therefore uses ``unseen_scores``, from networks trained with those documents held out.
    """

    network: TextNetwork
    sampled: np.ndarray
    unseen_scores: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``."""
        sample_arrays = {"sampled": self.sampled, "unseen_scores": self.unseen_scores}
        save_arrays(spark, path, sample_arrays | vars(self.network))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        sample_arrays = arrays.pop("sampled"), arrays.pop("unseen_scores")
        return cls(TextNetwork(**arrays), *sample_arrays)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score`` (0 to 1) for the full text. Null text is treated as empty."""
        score_udf = make_text_udf(docs.sparkSession, self.network, "double")
        return docs.withColumn("score", score_udf(text_col))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored. Conflicting labels resolve to toxic, and rows are deduplicated
    by id. If either class is missing, the model scores every text 0.5.
    """
    sample = _draw_sample(docs, labels, limits)
    texts = [np.frombuffer(row.words, np.uint32) for row in sample]
    targets = np.array([row.toxic for row in sample], int)
    oof_scores = np.zeros(len(sample))
    folds = np.arange(len(sample)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        held_out = folds == fold
        network = TextNetwork.fit(
            list(compress(texts, ~held_out)), targets[~held_out], settings
        )
        oof_scores[held_out] = network.score(compress(texts, held_out))
    id_hashes = np.array([row.id_hash for row in sample], np.int64)
    return ToxicityModel(
        TextNetwork.fit(texts, targets, settings), id_hashes, oof_scores
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float = THRESHOLD
) -> DataFrame:
    """Select a ``threshold`` per ``lang``, in steps of 0.01, by F1 on all its labelled rows.

    Among thresholds within one standard error of the best F1, pick the closest to ``default``, or
    the higher on a tie. Null languages and those with too few labels in either class are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.filter("lang IS NOT NULL")
        .select("doc_id", "lang", score_bin)
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows"))
    )
    candidates = (
        histogram.selectExpr(
            "*", f"explode(sequence(1, {_THRESHOLD_STEPS - 1})) AS cut"
        )
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.expr("sum(if(step >= cut, toxic, 0))").alias("caught"),
            F.expr("sum(if(step >= cut, rows, 0))").alias("flagged"),
            F.sum("toxic").alias("toxic"),
            F.expr("sum(rows - toxic)").alias("clean"),
        )
        .filter(F.least("toxic", "clean") >= MIN_CLASS_DOCUMENTS)
        .withColumn("f1", F.expr("2 * caught / (flagged + toxic)"))
        .withColumn("best", F.max("f1").over(Window.partitionBy("lang")))
        .filter("f1 >= best - sqrt(best * (1 - best) / toxic)")
    )
    distance = F.round(F.abs(F.col("threshold") - default), 9)
    nearest = F.max_by("threshold", F.struct(-distance, "threshold"))
    return candidates.groupBy("lang").agg(nearest.alias("threshold"))


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel, default: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` for every input row.

    A document is rejected if it scores at or above its language's threshold (or ``default`` if
    there is none). Duplicates are kept, other columns are ignored, and empty input yields no rows.
    """
    scored = materialize(
        model.score(docs.select("doc_id", "lang", "text")).drop("text")
    )
    return _with_decision(
        scored, _out_of_fold_thresholds(scored, labels, model, default), default
    )


def calibrate_language_thresholds(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel, default: float = THRESHOLD
) -> DataFrame:
    """Score the documents, then run ``calibrate_thresholds`` on the result.

    If ``labels`` is too large to broadcast, all texts are scored and only the scores are joined.
    """
    labels = materialize(_deduplicate_labels(labels))
    texts = docs.select("doc_id", "lang", "text")
    if fits_broadcast(labels):
        texts = texts.join(F.broadcast(labels), "doc_id", "left_semi")
    return _out_of_fold_thresholds(
        materialize(model.score(texts).drop("text")), labels, model, default
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel, default: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``classify_toxicity`` rejects, preserving all input columns.

    Each row is classified by its own text and language, even if its id is null or duplicated.
    """
    scored = model.score(docs.select("lang", "text", F.struct("*").alias("row"))).drop(
        "text"
    )
    classified = _with_decision(
        scored, calibrate_language_thresholds(docs, labels, model, default), default
    )
    # With a plain NOT, Spark would infer a null check on the score and evaluate the UDF twice.
    return classified.filter("rejected IS NOT TRUE").select("row.*")


def _out_of_fold_thresholds(
    scored: DataFrame, labels: DataFrame, model: ToxicityModel, default: float
) -> DataFrame:
    """Calibrate thresholds, using out-of-fold scores for documents in the training sample."""
    oof_scores = _to_broadcast_df(
        scored.sparkSession, id_hash=model.sampled, unseen=model.unseen_scores
    )
    calibration_df = scored.join(
        oof_scores, F.xxhash64("doc_id") == F.col("id_hash"), "left"
    )
    calibration_df = calibration_df.withColumn("score", F.coalesce("unseen", "score"))
    return calibrate_thresholds(calibration_df, labels, default)


def _with_decision(
    scored: DataFrame, thresholds: DataFrame, default: float
) -> DataFrame:
    joined = lookup_join(scored, thresholds, ["lang"], "left")
    threshold = F.coalesce("threshold", F.lit(default))
    rejected = (F.col("score") >= threshold).alias("rejected")
    return joined.select(*scored.columns, threshold.alias("threshold"), rejected)


def _draw_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> list[Row]:
    """Collect the training sample (``id_hash``, ``toxic``, hashed ``words``), sorted by id hash."""
    matched_labels = _deduplicate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hashed_ids = materialize(matched_labels.withColumn("id_hash", F.xxhash64("doc_id")))
    clean, toxic = (
        hashed_ids.filter(F.col("toxic") == label)
        .orderBy("id_hash")
        .limit(limits.documents)
        for label in (0, 1)
    )
    candidates = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    hashed = candidates.withColumn(
        "words", make_text_udf(docs.sparkSession, _hash_words, "binary")("text")
    )
    sample = materialize(
        hashed.groupBy("id_hash", "toxic").agg(F.max("words").alias("words"))
    )

    word_counts = sample.selectExpr("id_hash", "toxic", "length(words) div 4").collect()
    word_budget = dict.fromkeys((0, 1), limits.words)
    selected_hashes = []
    for id_hash, label, word_count in sorted(word_counts):
        if word_count <= word_budget[label]:
            word_budget[label] -= word_count
            selected_hashes.append(id_hash)
    selected_df = _to_broadcast_df(
        docs.sparkSession, id_hash=np.array(selected_hashes, np.int64)
    )
    return sorted(sample.join(selected_df, "id_hash", "left_semi").collect())


def _to_broadcast_df(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Build a broadcast DataFrame. Its size is bounded by one row per sampled document."""
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.expr("max(int(toxic))").alias("toxic"))


def _hash_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [word_buckets(text).tobytes() for text in texts.to_pylist()], pa.binary()
    )
