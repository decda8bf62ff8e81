"""Named queries that each run one operator with standard settings on a directory of tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from windrow.llm import toxicity
from windrow.llm.bpe import encode_and_decode
from windrow.llm.exact_dedup import find_exact_duplicates, normalised_text
from windrow.llm.examples import is_held_out
from windrow.llm.packing import pack_documents
from windrow.llm.page_labels import label_by_content
from windrow.llm.quality_model import classify_quality
from windrow.llm.quality_rules import apply_rules, base_rules, standard_rules
from windrow.llm.secret_scan import BASE_KINDS, find_secrets
from windrow.llm.simhash import find_near_duplicates
from windrow.llm.tables import read_corpus_table, training_labels
from windrow.llm.text_measures import base_text_metrics
from windrow.llm.texts import sanitized_text
from windrow.llm.token_counts import count_tokens
from windrow.llm.url_filter import ALLOW, BLOCK, SiteRule, judge_urls, mine_block_rules
from windrow.llm.vocabularies import TOKEN_ID, read_word_pieces, tokenizer_path

# File names relative to TOKENIZER_DIR.
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, with its text SHA-256."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return find_exact_duplicates(
        docs, extras={"text_sha256": sha2(normalised_text(), 256)}
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's CRC-32 and position in sequences of up to 1,024 tokens."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    pieces_df = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    position_cols = ["sequence_id", "offset", "context", "step_id"]
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic sentences. Training excludes held-out labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(docs, training_labels(spark, sf_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _format_struct_array(col("sentences"), "start", "end").alias("sentences"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a SHA-256 of those in ``BASE_KINDS``."""
    secrets_df = find_secrets(read_corpus_table(spark, sf_dir, "documents"))
    kind_names = [kind.name for kind in BASE_KINDS]
    fields = ("kind", "start", "end")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ),
        sha2(_format_struct_array(filter_by_kind(*kind_names), *fields), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(col("secrets"), *fields).alias("spans"),
    )


def url_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each URL using ``SITE_RULES``, falling back to rules mined from spam pages."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    mined_rules = mine_block_rules(label_by_content(pages))
    return judge_urls(pages.select("page_id", "url"), mined_rules, SITE_RULES).drop(
        "url"
    )


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    counts_df = count_tokens(docs, read_word_pieces(tokenizer_path(WORD_PIECES)))
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    ranks_path = tokenizer_path(MULTILINGUAL_RANKS)
    return encode_and_decode(docs, ranks_path).select(
        "doc_id",
        (octet_length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base metrics and its results under the base and standard rules."""
    metrics = base_text_metrics(sanitized_text())
    metrics_df = read_corpus_table(spark, sf_dir, "documents").withColumns(metrics)
    columns = {name: col(name) for name in metrics}
    base_failed = reduce(or_, (rule.rejects for rule in base_rules(columns))).alias(
        "base_failed"
    )
    results_df = apply_rules(metrics_df, standard_rules(columns))
    return results_df.select("doc_id", *metrics, base_failed, "kept")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from its text and site. Training excludes held-out labels.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    labels = training_labels(spark, sf_dir)
    scored_df = classify_quality(docs, labels, host=col("source"), path=col("lang"))
    return scored_df.withColumn("held_out", is_held_out())


def _format_struct_array(spans: Column, *fields: str) -> Column:
    """Format an array of structs as text, with colons between fields and commas between structs."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(entries, ",")
