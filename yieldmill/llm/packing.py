"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so each pool matches the corpus's length
distribution and packs as well as the full corpus would. Each pool is optimised by several islands, one Spark group
each, using the grouping genetic algorithm in `bin_evolution`. Between epochs, a shuffle migrates each island's best
packing to the next island. Islands operate on lengths only, never on tokens.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from yieldmill.llm.bin_evolution import Island
from yieldmill.llm.corpus import read_documents, sanitize_text, with_struct_fields
from yieldmill.llm.texts import (
    Batches,
    lengths_to_bounds,
    from_lists,
    map_chunks,
    owners,
    mark_run_starts,
    spans,
)
from yieldmill.llm.vocabulary import (
    BpeTokenizer,
    make_caching_encoder,
    get_tokenizer_path,
)
from yieldmill.plans.columns import unique_column_name
from yieldmill.plans.lineage import materialize
from yieldmill.plans.ordering import with_prefix_sums
from yieldmill.plans.skew import get_shuffle_partitions

WORD_BPE_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

_TOKEN_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. A pool stops early at its minimum sequence count; runs are deterministic per seed."""

    pool_size: int = 32_768
    n_islands: int = 3
    population: int = 4
    n_epochs: int = 3
    children_per_epoch: int = 60
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Apply `split_into_pieces` followed by `pack_pieces`. Tokens are materialised and shuffled once."""
    return pack_pieces(split_into_pieces(docs, tokenizer, capacity), capacity, config)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenise each text, append the separator and split into pieces of `capacity` tokens (the last may be shorter).

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, the `ids_crc32` checksum,
    and `tokens` as little-endian uint32. Null or empty text yields only the separator. Rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")

    def tokenize_and_split(batches: Batches) -> Batches:
        encode = None
        for batch in batches:
            encode = encode or make_caching_encoder(tokenizer)
            token_ids, bounds = from_lists(encode(batch["text"]))
            tokens, n_tokens = (
                np.insert(token_ids, bounds[1:], separator_id).astype(_TOKEN_DTYPE),
                np.diff(bounds) + 1,
            )
            n_pieces = -(-n_tokens // capacity)
            row_indices = owners(lengths_to_bounds(n_pieces))
            piece_indices = spans(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                n_tokens[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "tokens": [
                        piece.tobytes()
                        for piece in np.split(tokens, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    pieces_df = map_chunks(
        texts_df,
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, tokens binary",
    )
    return pieces_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "tokens",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack `pieces_df(doc_id, piece, length)`, adding each piece's `sequence_id` and `offset` in that sequence.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are not consecutive. The result is independent
    of input partitioning. Raises `ValueError` if any length is outside the range 1 to `capacity`.
    """
    row_id_col = unique_column_name(pieces_df, "row")
    placement_col = unique_column_name(pieces_df, "place")
    indexed_df = materialize(
        pieces_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(indexed_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    pools = _PackingPools(
        np.cumsum([counts.get(length, 0) for length in range(capacity)]),
        capacity,
        config,
    )

    sort_cols = ["length", "doc_id", "piece", row_id_col]
    ranked_df, _ = with_prefix_sums(
        indexed_df.select(*sort_cols), sort_cols, {"position": lit(1)}
    )
    # Placements are generated from a few rows, so Catalyst would underestimate their size and broadcast them.
    assigned_df = ranked_df.join(
        _optimize_pools(indexed_df.sparkSession, pools).hint("merge"),
        "position",
        "left",
    )
    # Full-length pieces are excluded from the pools; each gets its own sequence.
    sequence_id = coalesce("sequence_id", "position")
    offset = coalesce("offset", lit(0))
    placements_df = assigned_df.select(
        row_id_col,
        struct(sequence_id.alias("sequence_id"), offset.alias("offset")).alias(
            placement_col
        ),
    )
    return with_struct_fields(
        indexed_df.join(placements_df.hint("shuffle_hash"), row_id_col),
        col(placement_col),
    ).drop(row_id_col, placement_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by `sequence_id` into `tokens` and the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "tokens"))
    ).alias("pieces")
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", tokens, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "tokens", "doc_ids", "offsets")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's pieces in 2,048-token sequences, without the tokens themselves."""
    tokenizer = BpeTokenizer.load(get_tokenizer_path(WORD_BPE_FILE))
    return pack_pieces(
        split_into_pieces(read_documents(spark, data_dir), tokenizer).drop("tokens")
    )


@dataclass(frozen=True, eq=False)
class _PackingPools:
    """Packing pools derived solely from the cumulative histogram of piece lengths. Methods run on the executors."""

    n_up_to_length: np.ndarray
    capacity: int
    evolution: EvolutionConfig

    def __len__(self) -> int:
        return math.ceil(self.n_up_to_length[-1] / self.evolution.pool_size)

    def run_epoch(self, island_rows: pa.Table) -> pa.Table:
        """Evolve one island, retaining its population and migrating a copy of its best packing to the next island."""
        pool_id, island_id, epoch = (
            island_rows[name][0].as_py() for name in ("pool", "island", "epoch")
        )
        config = self.evolution
        island = self._island(pool_id, island_id, epoch)
        population = (
            _sort_packings(island_rows)
            if epoch
            else island.first_population(config.population)
        )
        elite, *others = island.evolve(
            population, config.population, config.children_per_epoch
        )
        survivors = [elite] if island.is_optimal(elite) else [elite, *others]
        target_islands = [
            *[island_id] * len(survivors),
            (island_id + 1) % config.n_islands,
        ]
        packings = [
            packing.astype(np.int32).tobytes() for packing in [*survivors, elite]
        ]
        return pa.table(
            {
                "pool": [pool_id] * len(target_islands),
                "island": target_islands,
                "packing": packings,
            }
        )

    def place_best(self, candidates: pa.Table) -> pa.Table:
        """Return the placements from a pool's best packing. A sequence's id is the position of its first piece."""
        pool_id = candidates["pool"][0].as_py()
        island = self._island(pool_id)
        best = min(_sort_packings(candidates), key=island.cost)
        order = np.argsort(best, kind="stable")
        positions = self._positions(pool_id)[order]
        starts = lengths_to_bounds(island.lengths[order])[:-1]
        first_indices = np.flatnonzero(mark_run_starts(best[order]))[best[order]]
        return pa.table(
            {
                "position": positions,
                "sequence_id": positions[first_indices],
                "offset": starts - starts[first_indices],
            }
        )

    def _positions(self, pool_id: int) -> np.ndarray:
        return np.arange(pool_id, self.n_up_to_length[-1], len(self))

    def _island(self, pool_id: int, *seeds: int) -> Island:
        lengths = np.searchsorted(
            self.n_up_to_length, self._positions(pool_id), side="right"
        )
        return Island(
            lengths,
            self.capacity,
            np.random.default_rng([self.evolution.seed, pool_id, *seeds]),
        )


def _optimize_pools(spark: SparkSession, pools: _PackingPools) -> DataFrame:
    """Run the genetic algorithm and return the `position`, `sequence_id` and `offset` of each pooled piece."""
    n_islands = pools.evolution.n_islands
    # Rows are small but compute-heavy, so fix the partition count to stop Spark from coalescing partitions by size.
    n_partitions = max(1, min(len(pools) * n_islands, get_shuffle_partitions(spark)))
    island_ids = explode(sequence(lit(0), lit(n_islands - 1)))
    population_df = spark.range(len(pools), numPartitions=1).select(
        col("id").alias("pool"), island_ids.alias("island")
    )
    for epoch in range(pools.evolution.n_epochs):
        partitioned_df = population_df.withColumn("epoch", lit(epoch)).repartition(
            n_partitions, "pool", "island"
        )
        population_df = partitioned_df.groupBy("pool", "island").applyInArrow(
            lambda island_rows: pools.run_epoch(island_rows),
            "pool bigint, island bigint, packing binary",
        )
    return population_df.groupBy("pool").applyInArrow(
        lambda candidates: pools.place_best(candidates),
        "position bigint, sequence_id bigint, offset bigint",
    )


def _sort_packings(rows: pa.Table) -> list[np.ndarray]:
    """Return the packings in sorted order so that task retries are deterministic regardless of input row order."""
    return [
        np.frombuffer(packing, np.int32)
        for packing in sorted(rows["packing"].to_pylist())
    ]
