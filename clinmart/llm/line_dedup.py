"""Removal of lines that many documents share (menus, licence notes, footers).

Lines are compared by a key: white space stripped at both ends, A-Z lower-cased.
A key found in at least min_documents documents loses its lines everywhere; all
other lines stay in place. Only 128-bit key hashes and line positions are
shuffled to find such lines, never the lines themselves. The text meets its list
of dropped positions in one join on the document, so a line shared by a third of
the corpus does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.llm.text import SPACES, read_table

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


#: Two hashes name a row: among very many rows, one alone could name two.
_ROW = ["_r1", "_r2"]


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_r1", F.xxhash64("doc_id", "text")).withColumn("_r2", F.xxhash64(F.lit(1), "doc_id", "text"))


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """docs with text replaced by its remaining lines, plus n_lines and n_dropped.

    Documents are counted by doc_id, so repeated rows of one id count once, and
    rows without an id count as one document. A NULL or empty text is one empty
    line; its result is an empty text. Rows are never removed.
    """
    keyed = _with_row(docs.select("doc_id", "text"))
    lines = (
        keyed.select("doc_id", *_ROW, F.posexplode(F.transform(_lines(F.col("text")), line_key)).alias("_at", "_key"))
        .where(F.length("_key") >= min_key_chars)
        .select("doc_id", *_ROW, "_at", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2"))
    )
    shared = (
        lines.select("_h1", "_h2", F.coalesce("doc_id", F.lit(-1)).alias("doc_id")).distinct()
        .groupBy("_h1", "_h2").count()
        .where(F.col("count") >= min_documents)
        .select("_h1", "_h2")
    )
    dropped = (
        lines.join(shared, ["_h1", "_h2"], "left_semi")
        .groupBy(*_ROW).agg(F.collect_set("_at").alias("_dropped"))
    )
    all_lines = F.col("_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_dropped"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (
        _with_row(docs.select(*names))
        .join(dropped, _ROW, "left")
        .withColumn("_lines", _lines(F.col("text")))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
        .withColumn(
            "text",
            F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit("")))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")),
        )
        .select(*names, "n_lines", "n_dropped")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of the remaining text for every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
