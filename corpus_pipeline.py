"""From raw documents to packed training sequences, in four restartable stages.

Toxicity filtering runs before near-deduplication, so that each duplicate group is represented by a
non-toxic document. The remaining documents are redacted for PII, then tokenized and packed. Each
stage writes Parquet for the next to read, so losing an executor only reruns its active tasks.

All stages accept nulls, process texts without truncation, and return no rows for empty input. All
but the last pass extra columns through, regardless of their names.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.jobs import PACKED_END_ID, WORD_TOKENIZER, is_held_out
from holdfast.llm.packing import split_documents, pack_pieces
from holdfast.llm.pii import Tagger, redact_pii
from holdfast.llm.pii_examples import generate_synthetic_examples
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tokens import resolve_tokenizer_path
from holdfast.llm.toxicity import drop_toxic, fit_toxicity
from holdfast.session import start_session
from holdfast.sources.tables import read_table, write_once
from holdfast.sources.workspace import fresh_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is strictly below their language's threshold.

    Null text is scored as empty text, and a null language uses the default threshold. Duplicate
    rows are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, labels, fit_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group linked by a SimHash Hamming distance of at most 2.

    Null and empty texts form one group, duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, keeping every row.

    Null text stays null and keeps its original ``n_chars``.
    """
    redacted = redact_pii(docs, Tagger.fit(generate_synthetic_examples(spark)))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ``ids`` and sequence position, for ``assemble_sequences``.

    Null or empty text yields a piece with only the end token. Duplicate rows are packed separately.
    """
    pieces = split_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKED_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Rerunning with the same ``output`` resumes from the first stage not yet written. If ``output``
    is omitted, stage tables are written as temporary data under ``spark.checkpoint.dir``.
    """
    output = output or fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = write_once(
            spark, f"{output}/{name}", partial(apply_stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for each stage's table")
    options = parser.parse_args()
    run(start_session(), options.tables, options.output)
