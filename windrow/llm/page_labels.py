"""Weak labelling of URLs from page content.

Crawled pages show which URLs lead to spam. Individual labels are noisy because legitimate pages can
contain the same keywords, but rules are only mined where most labels agree.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

# Keywords typical of gambling, drug and adult spam.
SPAM_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette"),
    *("cialis", "pills", "viagra"),
    *("escort", "porn", "xxx"),
)
_HTML_TAG_PATTERN = "<[^<>]*+>"


def label_by_content(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each page's ``url`` and ``blocked``, true if its ``html`` has a keyword outside tags.

    Matching is whole-word and case-insensitive. Pages with null HTML get a null label, which is
    ignored in training. Rows are labelled independently and without truncation, empty input returns
    no rows, and other columns are ignored.
    """
    if not keywords:
        raise ValueError("labelling needs at least one word")
    text = regexp_replace("html", _HTML_TAG_PATTERN, " ")
    keyword_pattern = "|".join(map(re.escape, keywords))
    return pages.select(
        "url", text.rlike(rf"(?iU)\b(?:{keyword_pattern})\b").alias("blocked")
    )
