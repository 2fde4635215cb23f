"""Run one corpus operator from Parquet to Parquet. The output directory must not already exist."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from yieldmill.llm import bpe, packing, quality_model, sharding, token_counts
from yieldmill.llm.fingerprints import SKETCH_SIZE, fingerprint_documents
from yieldmill.llm.jaccard_join import drop_near_duplicates, similarity_classes
from yieldmill.llm.jaccard_sets import SimilarityConfig
from yieldmill.llm.licenses import scan_licenses
from yieldmill.llm.line_dedup import (
    WINDOW_LINES,
    keep_first_passages,
    remove_repeated_lines,
)
from yieldmill.llm.quality_rules import apply_rules, keep_passing
from yieldmill.llm.vocabulary import BpeTokenizer, get_tokenizer_path
from yieldmill.plans import files
from yieldmill.session import build_session

Arguments = argparse.Namespace
Command = Callable[[DataFrame, Arguments], DataFrame | None]

OPTIONS = {
    "input": {"help": "Parquet file or folder with doc_id and text"},
    "output": {"help": "new folder for the result"},
    "--filter": {
        "action": "store_true",
        "help": "write the documents that stay instead of a verdict for each",
    },
    "--labels": {
        "required": True,
        "help": "Parquet file or folder with doc_id and quality",
    },
    "--max-rows": {
        "type": int,
        "default": quality_model.MAX_TRAINING_ROWS,
        "help": "most labelled rows to learn from",
    },
    "--keep-from": {
        "type": float,
        "default": quality_model.MIN_QUALITY_SCORE,
        "help": "least score of a good document",
    },
    "--lines": {"type": int, "default": WINDOW_LINES, "help": "lines in a window"},
    "--percent": {
        "type": int,
        "default": SimilarityConfig.percent,
        "help": "least Jaccard similarity of a link",
    },
    "--words": {
        "type": int,
        "default": SimilarityConfig.width,
        "help": "words in a shingle",
    },
    "--size": {"type": int, "default": SKETCH_SIZE, "help": "hashes in a fingerprint"},
    "--tokenizer": {
        "help": "vocabulary file; by default the usual one in TOKENIZER_DIR"
    },
    "--tokens": {
        "type": int,
        "default": packing.SEQUENCE_TOKENS,
        "help": "most tokens in a sequence",
    },
    "--by": {
        "nargs": "+",
        "default": ["lang", "source", "n_chars"],
        "help": "the columns that readers filter on",
    },
    "--shards": {"type": int, "default": sharding.N_SHARDS, "help": "number of shards"},
}

COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand handler, which returns the DataFrame to write or None if it writes its own output."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("classify", "--labels", "--max-rows", "--keep-from", "--filter")
def _classify(docs: DataFrame, args: Arguments) -> DataFrame:
    """Train a quality classifier on labelled documents and score the corpus."""
    labels = docs.sparkSession.read.parquet(files.literal(args.labels))
    model = quality_model.fit_quality_model(docs, labels, args.max_rows)
    return (quality_model.keep_good if args.filter else quality_model.score_quality)(
        docs, model, args.keep_from
    )


@command("rules", "--filter")
def _rules(docs: DataFrame, args: Arguments) -> DataFrame:
    """Evaluate each document against the quality rules."""
    return keep_passing(docs) if args.filter else apply_rules(docs)


@command("dedup-lines", "--lines", "--filter")
def _dedup_lines(docs: DataFrame, args: Arguments) -> DataFrame:
    """Deduplicate sequences of lines, keeping the first occurrence."""
    return (keep_first_passages if args.filter else remove_repeated_lines)(
        docs, args.lines
    )


@command("near-duplicates", "--percent", "--words", "--filter")
def _group_near_duplicates(docs: DataFrame, args: Arguments) -> DataFrame:
    """Group exact and near duplicates."""
    return (drop_near_duplicates if args.filter else similarity_classes)(
        docs, SimilarityConfig(args.percent, args.words)
    )


@command("licenses")
def _detect_licenses(docs: DataFrame, _args: Arguments) -> DataFrame:
    """Detect each document's licence notices and classify their terms."""
    return scan_licenses(docs)


@command("fingerprint", "--size", "--words")
def _fingerprint(docs: DataFrame, args: Arguments) -> DataFrame:
    """Add a sketch for estimating similarity between documents."""
    return fingerprint_documents(docs, args.size, args.words)


@command("count-tokens", "--tokenizer")
def _count_tokens(docs: DataFrame, args: Arguments) -> DataFrame:
    """Count each document's tokens using a SentencePiece vocabulary."""
    path = args.tokenizer or get_tokenizer_path(token_counts.PIECE_MODEL_FILE)
    return token_counts.count_tokens(docs, token_counts.UnigramVocabulary.load(path))


@command("encode", "--tokenizer")
def _encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Encode text as token IDs."""
    return bpe.encode(docs, _load_tokenizer(args, bpe.BYTE_BPE_FILE))


@command("decode", "--tokenizer")
def _decode(encoded: DataFrame, args: Arguments) -> DataFrame:
    """Decode the token IDs produced by encode back into text."""
    return bpe.decode(encoded, _load_tokenizer(args, bpe.BYTE_BPE_FILE))


@command("pack", "--tokenizer", "--tokens")
def _pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Pack the documents into training sequences."""
    packed = packing.pack_documents(
        docs, _load_tokenizer(args, packing.WORD_BPE_FILE), args.tokens
    )
    return packing.assemble_sequences(packed)


@command("shard", "--by", "--shards")
def _shard(docs: DataFrame, args: Arguments) -> None:
    """Write the documents as shards of equal size in bytes, clustered by several columns."""
    sharding.write_shards(
        sharding.assign_shards(docs, args.by, args.shards, octet_length("text")),
        args.output,
    )


def _load_tokenizer(args: Arguments, default_filename: str) -> BpeTokenizer:
    return BpeTokenizer.load(args.tokenizer or get_tokenizer_path(default_filename))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a one-line error message on invalid arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m yieldmill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("input", "output", *options):
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        result = args.run(build_session().read.parquet(files.literal(args.input)), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"yieldmill: {error}\n")
    if result is not None:
        result.write.parquet(args.output)
