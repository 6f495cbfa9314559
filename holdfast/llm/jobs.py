"""Jobs that run each operator on a full table in a data directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding). Vocabulary files are read from ``tokenizer_dir``,
which defaults to ``$TOKENIZER_DIR``. Checksums replace large values so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.neighbours import find_nearest_neighbours
from holdfast.llm.packing import split_documents, pack_pieces
from holdfast.llm.pii import Tagger, detect_pii
from holdfast.llm.pii_examples import generate_synthetic_examples
from holdfast.llm.pii_patterns import PATTERN_KINDS
from holdfast.llm.sentence_pieces import decode_pieces, encode_pieces
from holdfast.llm.sharding import document_size, write_shards
from holdfast.llm.simhash import group_near_duplicates
from holdfast.llm.token_counts import with_token_count
from holdfast.llm.tokens import resolve_tokenizer_path
from holdfast.llm.toxicity import THRESHOLD, fit_toxicity, classify_toxicity
from holdfast.llm.training_order import (
    ShardLayout,
    chunk_sequences,
    read_training_order,
    write_training_order,
)
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import result_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# End-of-document id used for packing, and the word tokenizer's end-of-text token id.
PACKED_END_ID = 0
END_OF_TEXT_ID = 49407

NUM_SHARDS = 40
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def is_held_out() -> Column:
    """Return whether a document is in the held-out test split (one third of documents)."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKED_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(queries, embeddings, NUM_NEIGHBOURS)


def detect_document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII spans per document as ``kind:start:end``, with regex match counts and a digest."""

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(texts, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(docs, Tagger.fit(generate_synthetic_examples(spark))).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag it at 0.7 and at its language's calibrated threshold.

    Labels of ``held_out`` documents are excluded from both training and threshold calibration.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return classify_toxicity(docs, labels, fit_toxicity(docs, labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "rejected",
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with its language and source for aggregation."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = with_token_count(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return token_counts.select("doc_id", "lang", "source", "n_tokens")


def write_document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 40 shards balanced by row count and clustered by language, source and size.

    Returns each document's shard and slot, read back from the written files.
    """
    docs = read_table(spark, data_dir, "documents")
    cluster_cols = ["lang", "source", document_size()]
    output = output or result_folder(spark, "document-shards")
    return write_shards(docs, output, cluster_cols, NUM_SHARDS, balance="rows").select(
        "doc_id",
        document_size().alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def write_training_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the whole corpus as shuffled binary sequences of 2048 tokens.

    Returns each sequence's slot, file offset and documents, and the CRC-32 of its stored record.
    """
    docs = read_table(spark, data_dir, "documents")
    layout = ShardLayout(pad_id=END_OF_TEXT_ID)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    output = output or result_folder(spark, "training-shards")
    sequences = chunk_sequences(docs, tokenizer_path, END_OF_TEXT_ID, layout)
    index = write_training_order(sequences, output, layout)
    stored = read_training_order(spark, output).selectExpr(
        "slot",
        f"int(slot div {layout.shard_sequences}) AS shard",
        f"slot % {layout.shard_sequences} * {layout.stride} AS byte_offset",
        "crc32(ids) AS ids_crc32",
    )
    return stored.join(index, "slot")


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    model = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return decode_pieces(encode_pieces(docs, model), model).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trip",
    )
