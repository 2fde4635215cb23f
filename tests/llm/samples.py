"""Small synthetic corpora and helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and temporary column names used by the operators, plus two names that need quoting.
_INTERNAL_COLUMN_NAMES = """
key KEY_ spans record hash size count first word id ids position range row run place
stays copy heft before quality features score kept n_words length shard sketch
"""
CONFLICTING_COLUMNS = (*_INTERNAL_COLUMN_NAMES.split(), "with.dot", "with space")

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_FUNCTION_WORDS = "the of and to in that".split()


def words(seed: int | str, n_words: int) -> list[str]:
    """Generate random words that resemble prose closely enough to pass the quality filters."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def generate_text(seed: int | str, n_words: int = 80, per_line: int = 16) -> str:
    text_words = words(seed, n_words)
    return "\n".join(
        " ".join(text_words[start : start + per_line]) + "."
        for start in range(0, n_words, per_line)
    )


def edited(
    original_words: Sequence[str], seed: int, n_edits: int, choices: int = 10**9
) -> str:
    """Return a text with random words replaced. A small `choices` makes different variants share some edits."""
    rng = random.Random(seed)
    edited_words = list(original_words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(choices)}"
    return " ".join(edited_words)


EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (2, generate_text(1)),
    (3, None),
    (4, ""),
    (5, " \t\r\n\x0b\x0c \n\n\n"),
    (6, "word"),
    (7, "WORD"),
    (8, generate_text(8)),
    (8, generate_text(8)),
    (9, generate_text("nine")),
    (9, generate_text("other nine")),
    (None, generate_text(1)),
    (None, generate_text("nameless")),
    (None, None),
    (
        -(2**63),
        "Ünï cödé ΣΑΣ İß e\u0301 中文字 \U0001f600\u200d\U0001f525 a\u00a0 b\u2003 c\u3000 \x00\x1c d\x85 e",
    ),
    (
        2**63 - 1,
        "it's <|endoftext|>we'll  see\r\n\r\n   x<|startoftext|> 1,234.5... CC BY\nall-rights_reserved #$%",
    ),
    (10, generate_text(10, 30_000)),
    (11, generate_text(10, 29_000)),
    (12, "x" * 50_000),
    (13, "again and again\n" * 3_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(
        n_partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each conflicting column appears exactly once and only `overwritten_columns` have changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    table = result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).toArrow()
    assert {
        name
        for name in CONFLICTING_COLUMNS
        if table[name].to_pylist() != ["mine"] * len(table)
    } == set(overwritten_columns)


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the documents in `data_dir` as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
