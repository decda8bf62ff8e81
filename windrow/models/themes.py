"""Topic modeling of a text stream with latent Dirichlet allocation (LDA)."""

from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
)

from windrow.functions.text import words
from windrow.functions.times import DAY_MS, floor_div, floor_to, record_ms
from windrow.models.lda import TopicModel, fit_lda
from windrow.operators.ordered import Sum, with_scans
from windrow.operators.records import drop_nulls
from windrow.sizing import spread
from windrow.storage import checkpoint

_MAX_PASSAGE_LENGTH = 20_000
_WORDS_PER_LABEL = 8
# Keeps the weight of terms with zero IDF positive, so every passage has a topic distribution.
_MIN_WEIGHT = 0.01
_TOPIC_DISTRIBUTION_SCHEMA = "msg_key STRING, period_start BIGINT, theme_no INT, theme_words STRING, share DOUBLE"


def build_passages(lines: DataFrame, period_ms: int) -> DataFrame:
    """Group consecutive lines into bounded-length passages of ``words`` per key and period.

    A single line is too short for topic inference, and a hot key's whole period is too large for
    one row. Lines with a null key also form passages, with ``has_key`` set to false.
    """
    period_keys = ["has_key", "msg_key", "period_start"]
    valid_lines = drop_nulls(lines, "msg_value").select(
        isnotnull("msg_key").alias("has_key"),
        coalesce("msg_key", lit("")).alias("msg_key"),
        floor_to(record_ms(), period_ms).alias("period_start"),
        "arrival_id",
        "msg_value",
    )
    with_offsets = with_scans(
        valid_lines, period_keys, end=Sum(length("msg_value") + 1)
    )
    passages = with_offsets.groupBy(
        *period_keys, floor_div(col("end"), _MAX_PASSAGE_LENGTH)
    ).agg(flatten(collect_list(words(col("msg_value")))).alias("words"))
    return passages.select(*period_keys, "words").filter(size("words") > 0)


def compute_topic_distributions(
    lines: DataFrame,
    themes: int = 8,
    period_ms: int = DAY_MS,
    num_features: int = 2**16,
    iterations: int = 20,
) -> DataFrame:
    """Compute each LDA topic's ``share`` of the words per key and period.

    The model is trained on all passages, without sampling. Words are hashed into ``num_features``
    buckets, so the model size is independent of the vocabulary, and are weighted by TF-IDF.
    ``theme_words`` labels each topic with its most likely words.
    """
    hashed = spread(checkpoint(build_passages(lines, period_ms))).withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="hashes", outputCol="counts"
    )
    term_counts = checkpoint(hashing_tf.transform(hashed).drop("hashes"))
    if term_counts.isEmpty():
        return lines.sparkSession.createDataFrame([], _TOPIC_DISTRIBUTION_SCHEMA)

    idf_weights = IDF(inputCol="counts").fit(term_counts).idf + _MIN_WEIGHT
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    tfidf = idf_scaler.transform(term_counts)
    model = fit_lda(tfidf, themes, iterations)

    keyed = tfidf.filter("has_key").withColumn("words", size("words"))
    label = get(lit(_build_topic_labels(tfidf, model, num_features)), "theme_no").alias(
        "theme_words"
    )
    topic_shares = posexplode("mix").alias("theme_no", "share")
    return (
        model.with_mixes(keyed.select("msg_key", "period_start", "words", "features"))
        .select("msg_key", "period_start", "words", topic_shares)
        .groupBy("msg_key", "period_start", "theme_no", label)
        .agg((F.sum(col("share") * col("words")) / F.sum("words")).alias("share"))
    )


def _build_topic_labels(
    tfidf: DataFrame, model: TopicModel, num_features: int
) -> list[str]:
    """Label each topic with its most frequent word from each of its top hash buckets."""
    terms = model.leading_terms(_WORDS_PER_LABEL)
    topics = posexplode(lit(terms)).alias("topic", "terms")
    ranks = posexplode("terms").alias("rank", "bucket")
    top_buckets = tfidf.sparkSession.range(1).select(topics).select("topic", ranks)
    # HashingTF and ``hash`` produce the same hash for integers, but not for strings.
    bucket = pmod(F.hash(xxhash64("word")), lit(num_features))
    top_words = (
        model.with_mixes(tfidf.select("words", "features"))
        .select("mix", explode("words").alias("word"))
        .join(broadcast(top_buckets), bucket == col("bucket"))
        .groupBy("topic", "rank", "word")
        .agg(F.sum(get("mix", "topic")).alias("use"))
        .groupBy("topic", "rank")
        .agg(F.max(struct("use", "word"))["word"])
    )
    rows = sorted(top_words.collect())
    return [
        " ".join(word for topic, _, word in rows if topic == n)
        for n in range(len(terms))
    ]
