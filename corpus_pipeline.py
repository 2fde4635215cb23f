"""Build packed training sequences from raw documents: two quality filters, two deduplication stages, and packing.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema. The filters drop
null and empty texts; if passed directly to a later stage, they survive deduplication and are packed as a separator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from yieldmill.llm.corpus import read_documents, read_labels
from yieldmill.llm.jaccard_join import drop_near_duplicates
from yieldmill.llm.line_dedup import keep_first_passages
from yieldmill.llm.packing import WORD_BPE_FILE, assemble_sequences, pack_documents
from yieldmill.llm.quality_model import fit_quality_model, keep_good
from yieldmill.llm.quality_rules import keep_passing
from yieldmill.llm.vocabulary import BpeTokenizer, get_tokenizer_path
from yieldmill.plans.lineage import materialize
from yieldmill.session import build_session


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled documents in `sf_dir` and drop the documents it rejects."""
    return keep_good(
        docs,
        fit_quality_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return keep_passing(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, drop documents emptied as a result, and recompute `n_chars`."""
    return keep_first_passages(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    return pack_documents(docs, BpeTokenizer.load(get_tokenizer_path(WORD_BPE_FILE)))


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus pipeline"), args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
