"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

_SYLLABLES = ["ba", "ne", "ri", "mo", "tu", "sel", "an", "kö", "vé"]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    kept score sentences secrets token_ids decoded n_words n_tokens rejected_by verdict rule host
    path label row salt salts count length word id_key text_key fingerprint component shard start
    offset trace features draw found extras key tokens own dotted.name
""".split()

# Strings built from the characters that tokenizers and splitters are most likely to disagree on.
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [
            *"aabetS01 \n\t\r\x0b\x1c\x00'.,!#éßЖ梦🙂\x85\xa0\u2003\u3000\u0301²",
            "  ",
            "'ll",
            " the",
        ]
    ),
    max_size=40,
).map("".join)


def prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)

    def generate_sentence() -> str:
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(9)
        )
        return " ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"])

    return "".join(generate_sentence() for _ in range(sentences)).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, prose(5)),
    (5, prose(5)),
    (6, prose(6)),
    (6, prose(7)),
    (None, prose(8)),
    (None, None),
    (-(2**63), "İ ẞ 梦 🙂\0 \u2028 e\u0301 <|endoftext|>"),
    (2**63 - 2, prose(9, sentences=5_000)),
    (10, "x" * 50_000),
]


def make_corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS, DOCS_SCHEMA))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def assert_other_columns_unchanged(result_df: DataFrame, *replaced_cols: str) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    other_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced_cols
    ]
    assert {
        value for row in result_df.select(*other_cols).collect() for value in row
    } == {"own"}


def unpacked(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()
