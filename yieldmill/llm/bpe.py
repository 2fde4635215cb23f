"""Byte-pair encoding via a lookup table of the corpus's distinct words, and decoding via a table of token pieces.

Merging pairs is the expensive part of encoding, and most words in a corpus are repeats. Each distinct word is
therefore encoded exactly once, and its token ids are joined back to its occurrences. Word frequencies are heavily
skewed, so the join is split in two: frequent words are broadcast, up to a size limit, and only occurrences of rare
words go through a shuffle join and are regrouped by document.
"""

from functools import partial
from itertools import accumulate, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from yieldmill.llm.corpus import read_documents, sanitize_text
from yieldmill.llm.texts import (
    Batches,
    as_bytes,
    lengths_to_bounds,
    chunk_by_size,
    split_at_word_starts,
    hash_strings,
    map_batches,
    map_chunks,
    sum_per_list,
)
from yieldmill.llm.vocabulary import (
    IDS_TYPE,
    BpeTokenizer,
    concat_word_ids,
    starts_word,
    get_tokenizer_path,
)
from yieldmill.plans.lineage import materialize, shuffles_released

BYTE_BPE_FILE = "byte_bpe_50k.json"

# Size limit for the frequent-word broadcast; about a million words.
MAX_FREQUENT_WORD_BYTES = 32 << 20

# Per-row overhead far exceeds the cost of a lookup, so decoding joins this many token columns per row.
_TOKENS_PER_ROW = 16
_TOKENS_PER_SEGMENT = 32 * _TOKENS_PER_ROW
_CHUNKS_PER_COUNT_BATCH = 4
_WORDS_PER_CHUNK = 100_000
_KEY_TYPE = "struct<doc_id: bigint, check: bigint>"
_WORD_RANKS_SCHEMA = f"key {_KEY_TYPE}, n_words bigint, outline binary, n_rare bigint"


def build_word_table(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each distinct `word`, including leading whitespace, with its count (`n`) and token `ids`."""

    def encode_words(batches: Batches) -> Batches:
        encoder = None
        for batch in batches:
            encoder = encoder or tokenizer.encoder()
            yield batch.append_column("ids", encoder(batch["word"]))

    partial_counts_df = map_chunks(
        docs.select(sanitize_text().alias("text")),
        _count_words,
        "word string, n bigint",
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    return map_batches(
        word_counts_df, encode_words, "word string, n bigint, ids array<int>"
    )


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    max_broadcast_bytes: int = MAX_FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Return `doc_id` and token `ids` per row, matching the tokenizer's output for the full text with no added tokens.

    Null or empty text produces no ids. A special token that appears literally in the text maps to its own id, and
    invalid UTF-8 is treated as U+FFFD. Rows with a duplicate or null id are distinguished by a 64-bit text hash.
    `max_broadcast_bytes` only affects how the work is distributed, not the result.
    """
    with shuffles_released(docs.sparkSession):
        words_df = materialize(build_word_table(docs, tokenizer))
    is_frequent = _is_frequent(words_df, max_broadcast_bytes)
    frequent_words = (
        words_df.where(is_frequent)
        .select(xxhash64("word").alias("hash"), "n", "ids")
        .toArrow()
    )
    frequent_words = frequent_words.sort_by([("n", "descending")])
    broadcast = docs.sparkSession.sparkContext.broadcast
    frequent_hashes = broadcast(frequent_words["hash"].to_numpy())
    frequent_ids = broadcast(_serialize_compressed(frequent_words.select(["ids"])))

    key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("check")
    )
    texts_df = docs.select(key.alias("key"), sanitize_text().alias("text"))
    rare_ids_df = (
        map_chunks(
            texts_df,
            partial(_find_rare_word_occurrences, frequent_hashes),
            f"key {_KEY_TYPE}, position int, word string",
        )
        .join(words_df.where(~is_frequent), "word")
        .repartition("key")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare_ids")
        )
    )
    word_ranks_df = map_chunks(
        texts_df, partial(_encode_word_ranks, frequent_hashes), _WORD_RANKS_SCHEMA
    )
    # Heavily duplicated rows contain only frequent words and need no join match, so salt their keys to avoid skew.
    salted_key = col("key").withField(
        "check", xxhash64("key.check", spark_partition_id())
    )
    salted_df = word_ranks_df.withColumn(
        "key", when(col("n_rare") == 0, salted_key).otherwise(col("key"))
    )
    joined_df = salted_df.drop("n_rare").join(rare_ids_df, "key", "left")
    return map_batches(
        joined_df,
        partial(_word_ranks_to_token_ids, frequent_ids),
        "doc_id bigint, ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Replace each row's `ids` with the decoded `text`, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 decodes to U+FFFD. The piece table is the size of the
    vocabulary and is broadcast, which avoids a shuffle and keeps each row's tokens contiguous and in order.
    """
    # Frequent tokens have low ids, so sorting by id improves CPU cache locality.
    pieces_df = materialize(
        encoded_df.sparkSession.createDataFrame(tokenizer.pieces().sort_by("id"))
    )
    slots, ids = range(_TOKENS_PER_ROW), col("ids")

    def slice_segment(start: Column) -> Column:
        return F.slice(ids, start + 1, _TOKENS_PER_SEGMENT)

    def build_offsets(step: int) -> Column:
        return sequence(lit(0), greatest(F.size(ids) - 1, lit(0)), lit(step))

    rows_df = encoded_df.select(
        struct("*").withField("ids", lit(True)).dropFields("text").alias("row"), ids
    )
    # Spark interprets higher-order functions, so use one only to slice segments. Token extraction uses codegen.
    segments = posexplode_outer(
        transform(build_offsets(_TOKENS_PER_SEGMENT), slice_segment)
    ).alias("stretch", "ids")
    tokens_df = rows_df.select("row", segments).withColumn(
        "start", explode_outer(build_offsets(len(slots)))
    )
    tokens_df = tokens_df.withColumns(
        {f"id_{slot}": get(ids, col("start") + slot) for slot in slots}
    )
    for slot in slots:
        tokens_df = tokens_df.join(
            F.broadcast(pieces_df.toDF(f"id_{slot}", f"piece_{slot}")),
            f"id_{slot}",
            "left",
        )
    fragments_df = tokens_df.select(
        when(expr("stretch = 0 AND start = 0"), col("row")).alias("row"),
        concat(*(coalesce(f"piece_{slot}", lit(b"")) for slot in slots)).alias("piece"),
    )
    texts_df = map_batches(
        fragments_df,
        _concat_pieces,
        StructType([fragments_df.schema["row"]]).add("text", StringType()),
    )
    return texts_df.select("row.*", "text").drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its ids and decoded text."""
    tokenizer = BpeTokenizer.load(get_tokenizer_path(BYTE_BPE_FILE))
    summary_columns = {
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": sha2(btrim(to_json("ids"), lit("[]")), 256),
    }
    decoded_df = decode(
        encode(read_documents(spark, data_dir), tokenizer).withColumns(summary_columns),
        tokenizer,
    )
    return decoded_df.select(
        "doc_id", *summary_columns, sha2("text", 256).alias("decoded_sha256")
    )


def _is_frequent(words_df: DataFrame, max_bytes: int) -> Column:
    """Build a predicate that selects the most frequent repeated words whose hashes and ids fit in `max_bytes`."""
    frequency_bucket = floor(4 * log2("n"))
    bucket_sizes_df = words_df.groupBy(frequency_bucket).agg(
        F.sum(12 + 4 * F.size("ids").cast("bigint"))
    )
    sizes = dict(sorted(bucket_sizes_df.collect(), reverse=True))
    selected = [
        bucket
        for bucket, size in zip(sizes, accumulate(sizes.values()))
        if bucket > 0 and size <= max_bytes
    ]
    return frequency_bucket >= selected[-1] if selected else lit(False)


def _serialize_compressed(table: pa.Table) -> bytes:
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        stream, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return stream.getvalue().to_pybytes()


def _count_words(batches: Batches) -> Batches:
    def count_chunk_words(texts: pa.Array) -> pa.Table:
        words = split_at_word_starts(texts, starts_word)
        return pa.table(
            {"word": words.distinct.cast(pa.string()), "n": np.bincount(words.codes)}
        )

    while counts := [
        count_chunk_words(batch["text"])
        for batch in islice(batches, _CHUNKS_PER_COUNT_BATCH)
    ]:
        totals = (
            pa.concat_tables(counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _find_rare_word_occurrences(
    frequent_hashes: Broadcast, batches: Batches
) -> Batches:
    frequent_index = pd.Index(frequent_hashes.value)
    for batch in batches:
        words = split_at_word_starts(batch["text"], starts_word)
        rare_positions = np.flatnonzero(
            (frequent_index.get_indexer(hash_strings(words.distinct)) < 0)[words.codes]
        )
        row_indexes = np.searchsorted(words.bounds, rare_positions, side="right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indexes),
                "position": (rare_positions - words.bounds[row_indexes]).astype(
                    np.int32
                ),
                "word": words.distinct.take(words.codes[rare_positions]).cast(
                    pa.string()
                ),
            }
        )


def _encode_word_ranks(frequent_hashes: Broadcast, batches: Batches) -> Batches:
    """Encode each text as the frequency ranks of its words, using 0 for rare words.

    The ranks are stored as byte planes, which compress to about a third of the text's size.
    """
    frequent_index = pd.Index(frequent_hashes.value)
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        words = split_at_word_starts(batch["text"], starts_word)
        ranks = (frequent_index.get_indexer(hash_strings(words.distinct)) + 1).astype(
            "<u4"
        )[words.codes]
        planes = ranks.view(np.uint8).reshape(-1, 4).T
        compressed = [
            compress(planes[:, start:stop].tobytes())
            for start, stop in pairwise(words.bounds.tolist())
        ]
        n_words = np.diff(words.bounds)
        n_rare = sum_per_list(ranks == 0, words.bounds)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": n_words,
                "outline": compressed,
                "n_rare": n_rare,
            }
        )


def _word_ranks_to_token_ids(compressed_ids: Broadcast, batches: Batches) -> Batches:
    frequent_ids = (
        pa.ipc.open_stream(compressed_ids.value)
        .read_all()["ids"]
        .combine_chunks()
        .cast(IDS_TYPE)
    )
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in chunk_by_size(
                batch["n_words"].to_numpy(), _WORDS_PER_CHUNK
            )
        ):
            planes = [
                np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
                for blob in chunk["outline"].to_pylist()
            ]
            indexes = np.frombuffer(np.hstack(planes).T.tobytes(), "<i4") - 1
            is_rare = indexes < 0
            matched_ids = frequent_ids.take(indexes[~is_rare])
            rare_ids = chunk["rare_ids"].flatten().cast(IDS_TYPE)
            text_order = (
                np.where(
                    is_rare, len(matched_ids) + np.cumsum(is_rare), np.cumsum(~is_rare)
                )
                - 1
            )
            word_ids = pa.concat_arrays([matched_ids, rare_ids]).take(text_order)
            ids = concat_word_ids(
                word_ids, lengths_to_bounds(chunk["n_words"].to_numpy())
            )
            yield pa.record_batch({"doc_id": chunk["key"].field("doc_id"), "ids": ids})


def _concat_pieces(batches: Batches) -> Batches:
    """Concatenate consecutive pieces into texts. Each text starts at a non-null `row` and may span batches."""
    rows, texts = None, []

    def build_output_batch(count: int) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts[:count]], pa.string()
        )
        return pa.record_batch({"row": rows[:count], "text": decoded})

    for batch in batches:
        data, bounds = as_bytes(batch["piece"])
        starts = np.flatnonzero(batch["row"].is_valid())
        continuation, *new_texts = np.split(data, bounds[starts])
        if texts:
            texts[-1] += continuation.data
        texts += map(bytearray, new_texts)
        new_rows = batch["row"].take(starts)
        rows = new_rows if rows is None else pa.concat_arrays([rows, new_rows])
        if len(texts) > 1:
            yield build_output_batch(len(texts) - 1)
            rows, texts = rows[-1:], texts[-1:]
    if texts:
        yield build_output_batch(1)
