"""Tests for Hilbert curve ordering, shard balancing and file pruning."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

from tests.compare import sort_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    read_document_rows,
    with_conflicting_columns,
)
from yieldmill.llm.sharding import (
    assign_shards,
    document_shards,
    hilbert_index,
    write_shards,
)


def collect_and_validate_shards(sharded_df) -> list[list]:
    """Return the rows of each shard, asserting contiguous slots and Hilbert order across all shards."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(a.curve_index <= b.curve_index for a, b in itertools.pairwise(rows))
    return list(shards.values())


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_column_prunes_most_files(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "format_string('https://example.org/%02d', id % 64) AS site",
        "pow(1.5, id DIV 64) AS size",
    )
    write_shards(
        assign_shards(grid_df, ["site", "size"], n_shards=4),
        str(tmp_path / "shards"),
        rows_per_file=256,
    )
    files = [
        pq.read_table(path).to_pydict()
        for path in (tmp_path / "shards").glob("*/*.parquet")
    ]
    assert sorted(doc_id for file in files for doc_id in file["doc_id"]) == list(
        range(4096)
    )
    for column, value in (("site", "https://example.org/20"), ("size", 1.5**40)):
        assert (
            sum(min(file[column]) <= value <= max(file[column]) for file in files),
            len(files),
        ) == (4, 16)


def test_hot_key_is_split_and_shard_weights_are_balanced(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'hot', nullif(string(id % 7), '3')) AS source",
        "nullif(id % 50, 9) AS size",
    )
    shards = collect_and_validate_shards(
        assign_shards(skewed_df, ["source"], 5, weight=col("size"))
    )
    weights = [sum(row.size or 1 for row in shard) for shard in shards]
    assert len(weights) == 5 and all(
        abs(weight - sum(weights) / 5) < 50 for weight in weights
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    metadata = {
        "lang": lit(None).cast("string"),
        "n": length("text"),
        "ratio": lit(float("nan")),
    }
    sharded_df = assign_shards(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_ROWS)
        ).withColumns(metadata),
        list(metadata),
        3,
    )
    shards = collect_and_validate_shards(sharded_df)
    assert sorted(map(len, shards)) == [6, 7, 7]
    assert sort_rows(row[:2] for shard in shards for row in shard) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(sharded_df, "shard")


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b")]])
def test_fewer_rows_than_shards(spark, rows):
    assert list(
        map(
            len,
            collect_and_validate_shards(
                assign_shards(create_documents_df(spark, rows), ["text", "doc_id"])
            ),
        )
    ) == [1] * len(rows)


def test_stored_documents_are_sharded_evenly(spark, small_dir):
    shards = collect_and_validate_shards(document_shards(spark, small_dir))
    rows = read_document_rows(small_dir)
    assert [shard[0].shard for shard in shards] == list(range(8))
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in rows
    )
    assert sort_rows(row[:4] for shard in shards for row in shard) == sort_rows(
        expected
    )
