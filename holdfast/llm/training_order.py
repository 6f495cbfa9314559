"""Write token sequences as binary shards, pre-shuffled into training order.

A keyed permutation assigns each sequence a global slot. Each slot range goes to one task, which
writes one file of fixed-width records. A trainer reads the files sequentially and can resume from
any slot by computing its offset. A complete output directory contains:

    shard-000000.bin, ...   little-endian unsigned token ids, ``length`` per record
    index                   Parquet: each slot's ``sequence_no``, ``n_tokens`` and ``doc_ids``
    manifest.json           the ``ShardLayout`` and the number of ``sequences``, written last
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.defaults import SEED
from holdfast.llm.feistel import Permutation
from holdfast.llm.texts import (
    to_binary_array,
    broadcast_kernel,
    prepare_workers,
    sanitize_text,
)
from holdfast.llm.tokens import Encoder
from holdfast.sources.tables import (
    resolve_arrow_path,
    qualify_path,
    glob_paths,
    write_bytes,
    write_table,
)
from holdfast.sources.workspace import stage_to_parquet

# ``monotonically_increasing_id`` stores the partition id above this many row number bits.
_ROW_BITS = 33
_RECORD_BATCH_SIZE = 1024

_SEQUENCE_SCHEMA = "doc_ids array<long>, ids binary"
_INDEX_SCHEMA = "slot long, sequence_no long, n_tokens long, doc_ids array<long>"


@dataclass(frozen=True)
class ShardLayout:
    """Shard format: ids per record, bytes per id, padding id, records per shard and shuffle key."""

    length: int = 2048
    id_bytes: int = 2
    pad_id: int = 0
    shard_sequences: int = 8192
    key: int = SEED

    @property
    def stride(self) -> int:
        """Record size in bytes."""
        return self.length * self.id_bytes


def chunk_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int, layout: ShardLayout
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and chunk into (``doc_ids``, ``ids``) rows.

    Each partition's documents are concatenated in input order, without a shuffle, so only its last
    sequence can be short. Null or empty text contributes only ``end_id``, duplicate rows are kept,
    and a null ``doc_id`` is listed as null. Other columns are ignored.
    """
    encoder = Encoder.from_file(tokenizer_path, end_id, layout.id_bytes)
    encode = broadcast_kernel(docs.sparkSession, encoder)
    schema = pa.schema({"doc_ids": pa.list_(pa.int64()), "ids": pa.binary()})

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_doc_ids, buffer = [], b""
        for batch in batches:
            sequences = []
            for doc_id, ids in zip(batch[0].to_pylist(), encode(batch[1]).to_pylist()):
                buffer += ids
                aligned_size = len(buffer) - len(buffer) % layout.stride
                for start in range(0, aligned_size, layout.stride):
                    record = buffer[start : start + layout.stride]
                    sequences.append(
                        {"doc_ids": [*buffered_doc_ids, doc_id], "ids": record}
                    )
                    buffered_doc_ids = []
                if buffer := buffer[aligned_size:]:
                    buffered_doc_ids.append(doc_id)
            yield pa.RecordBatch.from_pylist(sequences, schema)
        if buffer:
            yield pa.RecordBatch.from_pylist(
                [{"doc_ids": buffered_doc_ids, "ids": buffer}], schema
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text("text"))
    return texts.mapInArrow(chunk_partition, _SEQUENCE_SCHEMA)


def write_training_order(
    sequences: DataFrame, directory: str, layout: ShardLayout
) -> DataFrame:
    """Write sequences (``doc_ids``, binary ``ids``) to a new directory and return its index.

    Sequences are numbered in input order, so the same input and key produce the same files. Short,
    empty and null sequences are padded, those longer than ``layout.length`` raise an error, and
    duplicates each get a slot. Empty input produces no shards. Other columns are ignored. A shard
    becomes visible only once it is complete, and task retries are idempotent.
    """
    spark = sequences.sparkSession
    directory = qualify_path(spark, directory)
    if glob_paths(spark, directory, "*"):
        raise FileExistsError(f"{directory} is not empty")
    prepare_workers(spark)
    staged = stage_to_parquet(
        sequences.selectExpr(
            "monotonically_increasing_id() AS row_no",
            f"zeroifnull(ceil(length(ids) / {layout.id_bytes})) AS n_tokens",
            "cast(doc_ids AS array<long>) AS doc_ids",
            "coalesce(ids, X'') AS ids",
        ),
        "sequences",
    )
    partition = F.shiftright("row_no", _ROW_BITS)
    partition_stats = sorted(
        staged.groupBy(partition).agg(F.count("*"), F.max("n_tokens")).collect()
    )
    if any(max_tokens > layout.length for _, _, max_tokens in partition_stats):
        raise ValueError(f"A sequence has more than {layout.length} ids")
    partition_ids = np.array([partition_id for partition_id, _, _ in partition_stats])
    offsets = np.array([0, *accumulate(count for _, count, _ in partition_stats)])
    permutation = Permutation(int(offsets[-1]), layout.key)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use zstd: Spark's shuffle codec has no entropy coder and barely compresses token ids.
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            partition_id, row_index = np.divmod(
                batch["row_no"].to_numpy(), 2**_ROW_BITS
            )
            sequence_no = (
                offsets[np.searchsorted(partition_ids, partition_id)] + row_index
            )
            ids = pa.array(map(compress, batch["ids"].to_pylist()), pa.binary())
            columns = [
                permutation(sequence_no),
                sequence_no,
                batch["n_tokens"],
                batch["doc_ids"],
                ids,
            ]
            yield pa.record_batch(
                columns, ["slot", "sequence_no", "n_tokens", "doc_ids", "ids"]
            )

    num_shards = max(math.ceil(permutation.size / layout.shard_sequences), 1)
    index_rows = (
        staged.mapInArrow(assign_slots, f"{_INDEX_SCHEMA}, ids binary")
        .repartitionById(num_shards, F.expr(f"int(slot div {layout.shard_sequences})"))
        .sortWithinPartitions("slot")
        .mapInArrow(
            lambda batches: _write_shard(batches, directory, layout), _INDEX_SCHEMA
        )
    )
    index = write_table(index_rows, f"{directory}/index")
    manifest = {"sequences": permutation.size, "layout": asdict(layout)}
    write_bytes(spark, f"{directory}/manifest.json", json.dumps(manifest).encode())
    return index


class ShardReader:
    """Sequential reader of a complete shard directory for training. Needs no Spark session."""

    def __init__(self, directory: str) -> None:
        self._files, self._folder = resolve_arrow_path(directory)
        with self._files.open_input_stream(f"{self._folder}/manifest.json") as stream:
            manifest = json.loads(stream.read())
        self.sequences = manifest["sequences"]
        self.layout = ShardLayout(**manifest["layout"])

    def batches(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first slot, token id matrix) batches of consecutive records from ``start``."""
        layout = self.layout
        shard_size = self.layout.shard_sequences
        stop = self.sequences if stop is None else min(stop, self.sequences)
        while start < stop:
            shard_id, record_index = divmod(start, shard_size)
            shard_stop = min(stop, (shard_id + 1) * shard_size)
            with self._files.open_input_file(
                _shard_path(self._folder, shard_id)
            ) as file:
                file.seek(record_index * layout.stride)
                for slot in range(start, shard_stop, _RECORD_BATCH_SIZE):
                    count = min(_RECORD_BATCH_SIZE, shard_stop - slot)
                    ids = np.frombuffer(
                        file.read(count * layout.stride), f"<u{layout.id_bytes}"
                    )
                    yield slot, ids.reshape(count, layout.length)
            start = shard_stop


def read_training_order(
    spark: SparkSession, directory: str, start: int = 0
) -> DataFrame:
    """Read ``slot`` and the padded binary ``ids`` of all records from slot ``start`` onward."""
    prepare_workers(spark)
    reader = ShardReader(qualify_path(spark, directory))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots in (batch["id"].to_numpy() for batch in batches):
            for slot, ids in reader.batches(int(slots[0]), int(slots[-1]) + 1):
                records = to_binary_array(
                    ids.ravel(), np.arange(len(ids) + 1) * ids.shape[1]
                )
                yield pa.record_batch(
                    {"slot": slot + np.arange(len(ids)), "ids": records}
                )

    # Use one row per slot: with one per shard, Spark would underestimate the size and broadcast it.
    num_partitions = max(
        math.ceil((reader.sequences - start) / reader.layout.shard_sequences), 1
    )
    slots_df = spark.range(start, reader.sequences, numPartitions=num_partitions)
    return slots_df.mapInArrow(read_partition, "slot long, ids binary")


def _shard_path(directory: str, shard_id: int) -> str:
    return f"{directory}/shard-{shard_id:06d}.bin"


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write one partition's sorted slot range as a shard and yield its index rows."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, directory = resolve_arrow_path(uri)
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    decompress = zstandard.ZstdDecompressor().decompress
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little") * layout.length
    with fs.open_output_stream(temp_path) as stream:
        for batch in chain([first_batch], batches):
            records = map(decompress, batch["ids"].to_pylist())
            stream.write(b"".join(ids + padding[len(ids) :] for ids in records))
            yield batch.drop_columns("ids")
    fs.move(
        temp_path,
        _shard_path(
            directory, first_batch["slot"][0].as_py() // layout.shard_sequences
        ),
    )
