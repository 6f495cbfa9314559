"""Best-fit packing of documents into training sequences, using a grouping genetic algorithm.

Only documents longer than a sequence are split. Pieces are ranked by length and assigned
round-robin to pools of bounded size, so every pool has the length distribution of the whole corpus.
Several islands evolve packings of each pool. After each epoch, a shuffle migrates each island's
best packing to the next island in a ring. The search uses only lengths, never token ids.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.defaults import SEED
from holdfast.llm.bin_evolution import Island
from holdfast.llm.texts import prepare_workers, make_text_udf
from holdfast.llm.tokens import Encoder
from holdfast.operators.ordering import with_rank
from holdfast.sources.workspace import stage_to_parquet

SEQUENCE_LENGTH = 2048
ID_BYTES = 4

_ISLANDS_PER_TASK = 32
_MEMBER_SCHEMA = "pool long, island int, lengths array<int>, genome array<int>, bins int, looseness double"


@dataclass(frozen=True)
class EvolutionSettings:
    """Per-pool search settings. Each island generates ``children`` packings per epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 3
    epochs: int = 3
    children: int = 16
    seed: int = SEED


def split_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, 0-based ``piece``, ``start``, ``length`` and
    ``ids`` (little-endian 32-bit integers); other columns are ignored. Null or empty text produces
    a single one-token piece. Duplicate rows produce duplicate pieces, and a null ``doc_id`` is
    passed through like any other.
    """
    split_fn = partial(
        _encode_and_split,
        Encoder.from_file(tokenizer_path, eos_id, ID_BYTES),
        capacity * ID_BYTES,
    )
    pieces = make_text_udf(docs.sparkSession, split_fn, "array<binary>")("text")
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    settings: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding or replacing ``sequence_id`` and ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns pass through. No pool
    uses more sequences than best-fit decreasing would. Ties in length are broken by document and
    piece, so the result does not depend on the partitioning. Duplicate rows are packed separately.
    A piece whose length is null or outside 1 to ``capacity`` gets nulls. Empty input gives no rows.
    """
    staged = stage_to_parquet(
        pieces.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.struct("*").alias("carried"),
        ),
        "pieces",
    )
    sizes = staged.select("row_no", "carried.doc_id", "carried.piece", "carried.length")
    assignments = _place(
        sizes.filter(F.col("length").between(1, capacity)), capacity, settings
    )
    added_names = ["sequence_id", "offset"]
    passthrough_names = [
        name for name in pieces.columns if name.lower() not in added_names
    ]
    passthrough_cols = [
        F.col("carried")[name].alias(name) for name in passthrough_names
    ]
    return staged.join(assignments, "row_no", "left").select(
        *passthrough_cols, *added_names
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return a row per sequence: ordered ``doc_ids`` and ``offsets``, and concatenated ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


def _encode_and_split(encoder: Encoder, stride: int, texts: pa.Array) -> pa.Array:
    encoded = encoder(texts).to_pylist()
    pieces = [
        [ids[i : i + stride] for i in range(0, len(ids), stride)] for ids in encoded
    ]
    return pa.array(pieces, pa.list_(pa.binary()))


def _place(sizes: DataFrame, capacity: int, settings: EvolutionSettings) -> DataFrame:
    num_pools = max(math.ceil(sizes.count() / settings.pool_pieces), 1)
    sort_keys = [-F.col("length"), F.col("doc_id"), F.col("piece"), F.col("row_no")]
    ranked = with_rank(sizes, [], sort_keys, "rank").withColumn(
        "pool", F.col("rank") % num_pools
    )
    sorted_pieces = F.array_sort(F.collect_list(F.struct("rank", "row_no", "length")))
    pools = stage_to_parquet(
        ranked.groupBy("pool").agg(sorted_pieces.alias("pieces")), "pools"
    )

    lengths = pools.select(
        "pool", F.col("pieces.length").cast("array<int>").alias("lengths")
    )
    binned = (
        pools.join(_find_best_genomes(lengths, capacity, settings), "pool")
        .select(
            "pool", F.inline(F.arrays_zip("pieces", "genome")).alias("piece", "bin")
        )
        .select("pool", "bin", "piece.*")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy("rank")
    )
    return binned.select(
        "row_no",
        (F.col("pool") * settings.pool_pieces + F.col("bin")).alias("sequence_id"),
        (cumulative_length - F.col("length")).alias("offset"),
    )


def _find_best_genomes(
    pools: DataFrame, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    prepare_workers(pools.sparkSession)
    num_tasks = max(math.ceil(pools.count() * settings.islands / _ISLANDS_PER_TASK), 1)
    members = pools.withColumns(
        {
            "island": F.explode(F.sequence(F.lit(0), F.lit(settings.islands - 1))),
            "genome": F.lit(None).cast("array<int>"),
        }
    )
    for epoch in range(settings.epochs):
        # Evolution is CPU-bound despite the small data size, so partitions must not be coalesced.
        repartitioned = members.repartition(num_tasks, "pool", "island")
        members = run_epoch(repartitioned, epoch, capacity, settings)
    best_genome = F.min(F.struct("bins", "looseness", "genome"))["genome"]
    return members.groupBy("pool").agg(best_genome.alias("genome"))


def run_epoch(
    members: DataFrame, epoch: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Evolve each island for one epoch and migrate a copy of its best member to the next island.

    One row per island holds the pool's ``lengths``. An island without genomes initialises its own.
    The RNG depends only on the seed, pool, island and epoch, so task retries are deterministic.
    """

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([settings.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        genomes = [genome.values.to_numpy() for genome in group["genome"].drop_null()]
        genomes = sorted(genomes, key=bytes) or island.founders(settings.population)
        survivors = island.evolve(genomes, settings.population, settings.children)

        genomes = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % settings.islands
        ]
        bins, looseness = zip(*map(island.cost, genomes))
        return pa.table(
            {
                "pool": [pool_id] * len(genomes),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": pa.array(
                    [lengths] + [None] * len(survivors), pa.list_(pa.int32())
                ),
                "genome": pa.array(genomes, pa.list_(pa.int32())),
                "bins": pa.array(bins, pa.int32()),
                "looseness": looseness,
            }
        )

    return members.groupBy("pool", "island").applyInArrow(evolve_island, _MEMBER_SCHEMA)
