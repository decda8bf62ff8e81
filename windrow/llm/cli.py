"""Apply one corpus operator to a Parquet table, and write its result as a new table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from windrow.llm import packing, simhash, toxicity
from windrow.llm.bpe import decode_documents, encode_documents
from windrow.llm.exact_dedup import drop_exact_duplicates
from windrow.llm.page_labels import label_by_content
from windrow.llm.quality_model import classify_quality
from windrow.llm.quality_rules import apply_rules
from windrow.llm.secret_scan import redact_secrets
from windrow.llm.token_counts import count_tokens
from windrow.llm.url_filter import judge_urls, mine_block_rules
from windrow.llm.vocabularies import read_word_pieces
from windrow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = build_session("windrow-corpus")
    if "labels" in options:
        options["labels"] = spark.read.parquet(options["labels"])
    operator(spark.read.parquet(input_path), **options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="windrow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, operator: Callable[..., DataFrame], help_text: str):
        """Register a subcommand whose options are passed to ``operator`` as keyword arguments.

        Omitted options use the operator's defaults.
        """
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("input", help="Parquet file or folder to read")
        subparser.add_argument("output", help="folder to write; it must not exist yet")
        return subparser.add_argument

    add_command("drop-copies", drop_exact_duplicates, "Keep one document of each text.")

    add_arg = add_command(
        "drop-near-copies", simhash.drop_near_duplicates, "Keep one of similar texts."
    )
    add_arg("--shingle-words", type=int, help="words in each shingle of a fingerprint")
    add_arg(
        "--max-distance", type=int, help="most bits in which linked fingerprints differ"
    )

    add_arg = add_command(
        "drop-toxic", _drop_toxic, "Learn toxicity from labels, and drop what is toxic."
    )
    add_arg("--labels", required=True, help="table of doc_id and toxic")
    add_arg("--threshold", type=float, help="score from which a document is dropped")

    add_command(
        "apply-rules", apply_rules, "Mark the documents that break a quality rule."
    )

    add_arg = add_command(
        "score-quality", classify_quality, "Score quality from each text and its url."
    )
    add_arg("--labels", required=True, help="table of doc_id and quality")
    add_arg(
        "--threshold", type=float, help="score from which a document is marked as kept"
    )

    add_arg = add_command(
        "judge-urls", _classify_urls, "Mine rules, and allow or block each url by them."
    )
    add_arg(
        "--labels",
        help="table of url and blocked; by default, spam words in html are the labels",
    )

    add_arg = add_command("redact", redact_secrets, "Blank the secrets in each text.")
    add_arg("--placeholder", help="what takes the place of a secret")

    add_arg = add_command(
        "count-tokens", _count_tokens, "Count each text's words and word pieces."
    )
    add_arg(
        "--vocabulary",
        required=True,
        help="SentencePiece model, WordPiece JSON or list of pieces",
    )

    for add_arg in (
        add_command(
            "encode", encode_documents, "Add each text's byte-level BPE token_ids."
        ),
        add_command(
            "decode", decode_documents, "Add the text that token_ids stand for."
        ),
    ):
        add_arg(
            "--ranks",
            dest="ranks_path",
            required=True,
            help="file of tokens and their ranks",
        )

    add_arg = add_command(
        "pack", packing.training_sequences, "Pack the texts into training sequences."
    )
    add_arg(
        "--tokenizer",
        dest="tokenizer_path",
        required=True,
        help="JSON file of a tokenizer",
    )
    add_arg("--tiers", type=int, nargs="+", help="context sizes, in tokens")
    add_arg("--end-id", type=int, help="token that ends each document")
    add_arg("--step-tokens", type=int, help="tokens in each training step")
    return parser


def _drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels), threshold)


def _classify_urls(pages: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    labeled_df = label_by_content(pages) if labels is None else labels
    return judge_urls(pages, mine_block_rules(labeled_df))


def _count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    return count_tokens(docs, read_word_pieces(vocabulary))
