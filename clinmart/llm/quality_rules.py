"""Rule-based document filter with a hashed n-gram likelihood ratio.

Base rules reject texts that are very short or mostly repeat themselves. Every
other document is scored by how much likelier its words and word pairs are under
a trusted corpus than under the raw one: n-grams are hashed into a fixed number
of buckets, both corpora become multinomials over the buckets, and the mean log
ratio per n-gram decides. The mean makes the score independent of length, and a
fixed threshold makes the verdict on a document the same on every run.

Everything runs as SQL functions. What leaves the executors is one number per
bucket, whatever the size of the corpus.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.llm.text import SPACES, count_chars, read_table, words

BUCKETS = 1 << 14
TRUSTED_ROWS = 10_000
#: Pseudo-counts, spread as in the raw corpus, that steady a small trusted sample.
PRIOR = BUCKETS
MIN_LOG_RATIO = -0.08
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"


def _buckets(hashes: Column) -> Column:
    """Bucket numbers of all single words, then of all pairs of neighbours."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(
        hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int")
    )
    return F.concat(single, F.slice(pairs, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))))


def _hashed(docs: DataFrame) -> DataFrame:
    """The documents with _words and their 64-bit hashes."""
    return docs.withColumn("_words", words(F.col("text"))).withColumn(
        "_hashes", F.transform("_words", lambda w: F.xxhash64(w))
    )


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Log of trusted over raw probability for each bucket.

    The raw multinomial counts every n-gram of docs. The trusted one counts the
    documents named in trusted_ids (column doc_id), of which TRUSTED_ROWS at most
    are used, chosen by a hash of the id; this bound is what allows the broadcast.
    Without any trusted document every ratio is 0.
    """
    sample = (
        trusted_ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
        .withColumn("_trusted", F.lit(1))
    )
    counts = (
        _hashed(docs.select("doc_id", "text"))
        .join(F.broadcast(sample), "doc_id", "left")
        .select("_trusted", F.explode(_buckets(F.col("_hashes"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("_trusted").alias("trusted"))
        .collect()
    )
    ratios = [0.0] * BUCKETS
    n_raw, n_trusted = sum(row.raw for row in counts), sum(row.trusted for row in counts)
    for row in counts if n_trusted else []:
        share = row.raw / n_raw
        ratios[row.bucket] = log((row.trusted + PRIOR * share) / (n_trusted + PRIOR) / share)
    return ratios


def _repeated_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside five-word windows that occur twice or more in the text."""
    last = F.size("_hashes") - WINDOW_WORDS
    window = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(WINDOW_WORDS)]),
    )
    df = df.withColumn("_windows", F.when(last >= 1, window))
    at = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), at))
    same = lambda x, j: F.coalesce(x["h"] == F.get(F.col("_sorted"), j)["h"], F.lit(False))
    marked = F.transform(
        "_sorted", lambda x, j: F.when(same(x, j - 1) | same(x, j + 1), x["i"]).otherwise(F.lit(-1))
    )
    df = df.withColumn("_starts", F.sort_array(F.filter(marked, lambda i: i >= 0)))
    new_words = F.transform(
        "_starts",
        lambda x, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(F.col("_starts"), j + 1) - x, F.lit(WINDOW_WORDS))),
    )
    total = F.aggregate(new_words, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def score_documents(docs: DataFrame, log_ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """docs with the rule columns, log_ratio and kept.

    A NULL or blank text has no words and fails the base rules; its log_ratio is
    0. Columns of docs with the names of result columns are replaced.
    """
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in log_ratios)), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    grams = F.greatest(2 * F.size("_hashes") - 1, F.lit(1))
    df = (
        _repeated_words(_hashed(docs))
        .withColumn("_lines", lines)
        .withColumn("_buckets", _buckets(F.col("_hashes")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, SPACES, "")).cast("long"))
        .withColumn("n_symbols", count_chars(text, SYMBOLS).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn(
            "log_ratio",
            F.aggregate("_buckets", F.lit(0.0), lambda total, b: total + F.get(table, b)) / grams,
        )
        # A condition on the verdict must not be moved below this point: it would carry the
        # array expressions along and evaluate them once per word. Row numbers hold it here.
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
        .withColumn("kept", (F.col("_row") >= 0) & ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio))
    )
    return df.drop("_words", "_hashes", "_windows", "_sorted", "_starts", "_lines", "_buckets", "_row")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids that reviewers marked as good and harmless."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule figures and the verdict for every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = fit_log_ratios(docs, trusted_documents(read_table(spark, data_dir, "labels")))
    return score_documents(docs, ratios).drop("text")
