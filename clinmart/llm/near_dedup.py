"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature has VALUES minimum hashes of BITS bits each over a document's
five-word shingles. Two documents at the least similarity differ in about 15 % of
the values. The values are split into CHUNKS chunks; two signatures that differ
in at most 2 * CHUNKS - 1 values must have a chunk with one difference or none,
so a key for each chunk with each one of its values left out finds every such
pair. At 64 values and 12 chunks the guaranteed distance is 23, which a pair with
a similarity of 0.85 exceeds with a probability of about 1 in 100,000. A lower least
similarity needs more chunks: 16 guarantee a distance of 31.

Texts with the same shingles become one class first. Classes that share a key are
gathered into families by links to the smallest of each key, never as pairs. In a
family all sets are compared in full, in tasks of two blocks of limited size, so
a large family is spread over many tasks; each task returns only the links that
join groups, fewer than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.llm.graph import components
from clinmart.llm.shingles import chunks, mix64, shingle_hashes
from clinmart.llm.text import read_table
from clinmart.sources.sinks import materialize

VALUES = 64
BITS = 16
CHUNKS = 12
SIMILAR_PERCENT = 85
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2_000_000

_U = np.uint64


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: number of shingles, a 128-bit hash of their set, and the packed signature."""
    seeds = mix64(np.arange(1, VALUES + 1, dtype=np.uint64))
    for batch in batches:
        for first, texts in chunks(batch.column("text")):
            hashes, bounds = shingle_hashes(texts)
            sets = [np.unique(hashes[bounds[i] : bounds[i + 1]]) for i in range(len(texts))]
            sizes = np.array([len(s) for s in sets])
            high, low = np.zeros((2, len(sets)), dtype=np.uint64)
            values = np.zeros((len(sets), VALUES), dtype=f"<u{BITS // 8}")
            full = sizes > 0
            if full.any():
                flat = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                high[full] = np.add.reduceat(mix64(flat ^ _U(1)), starts)
                low[full] = np.add.reduceat(mix64(flat), starts)
                for i, seed in enumerate(seeds):
                    least = np.minimum.reduceat((flat ^ seed) * (seed | _U(1)), starts)
                    values[full, i] = (mix64(least) & _U((1 << BITS) - 1)).astype(values.dtype)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.array(low.view(np.int64)),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_high", "set_low", "signature"],
            )


def _keys(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """(key, doc_id) for every chunk of each signature with every one of its values left out."""
    chunk_of = np.arange(VALUES) * parts // VALUES
    places = np.arange(VALUES, dtype=np.uint64) << _U(BITS)
    first = np.flatnonzero(np.diff(chunk_of, prepend=-1))
    for batch in batches:
        if len(batch) == 0:
            continue
        raw = b"".join(batch.column("signature").to_pylist())
        values = np.frombuffer(raw, dtype=f"<u{BITS // 8}").reshape(-1, VALUES).astype(np.uint64)
        mixed = mix64(values + places + _U(1))
        left = np.add.reduceat(mixed, first, axis=1)[:, chunk_of] - mixed
        keys = mix64(left ^ places)
        ids = np.repeat(batch.column("doc_id").to_numpy(), VALUES)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "doc_id"])


def joining_links(sets: list[np.ndarray], blocks: np.ndarray, percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets that connect what all such links connect.

    With two different numbers in blocks only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, blocks = sizes[order], blocks[order]
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    across = blocks.min() != blocks.max()
    group, present, found = np.arange(len(sets)), np.zeros(flat.max() + 1, dtype=bool), []
    for i in range(len(sets)):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        open_ = group[i + 1 : end] != group[i]
        if across:
            open_ &= blocks[i + 1 : end] != blocks[i]
        if not open_.any():
            continue
        mine = flat[bounds[i] : bounds[i + 1]]
        present[mine] = True
        shared = np.add.reduceat(present[flat[bounds[i + 1] : bounds[end]]].astype(np.int64), bounds[i + 1 : end] - bounds[i + 1])
        present[mine] = False
        union = sizes[i] + sizes[i + 1 : end] - shared
        for j in np.flatnonzero(open_ & (100 * shared >= percent * union)) + i + 1:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((int(order[i]), int(order[j])))
    return found


def _compare(table: pa.Table, percent: int) -> pa.Table:
    table = table.combine_chunks()
    sets = []
    texts = table.column("text").combine_chunks()
    for _, part in chunks(texts if isinstance(texts, pa.Array) else texts.chunk(0)):
        hashes, bounds = shingle_hashes(part)
        sets += [np.unique(hashes[bounds[i] : bounds[i + 1]]) for i in range(len(part))]
    links = joining_links(sets, table.column("block").to_numpy(), percent)
    ids = table.column("doc_id").to_numpy()
    a, b = (np.array([ids[link[k]] for link in links], dtype=np.int64) for k in (0, 1))
    return pa.table({"a": a, "b": b})


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT, parts: int = CHUNKS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text).

    Texts are linked from a similarity of percent up; parts is the number of chunks.
    component_id is the smallest doc_id that links reach; the document with that id
    is kept. A text without words has no links. Rows that repeat a doc_id are one
    document with several texts. A row without a doc_id is kept and has no
    component.
    """
    signed = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_high long, set_low long, signature binary"
        )
    )
    linked = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(
        linked.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("class_id"), F.first("signature").alias("signature"))
    )
    keys = classes.select(F.col("class_id").alias("doc_id"), "signature").mapInArrow(lambda b: _keys(b, parts), "key long, doc_id long")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("_last")).where("a <> _last")
    stars = keys.join(shared, "key").select("a", F.col("doc_id").alias("b")).distinct()
    families = components(stars)
    families = materialize(
        families.union(families.select(F.col("component").alias("node"), "component").distinct())
        .join(linked.groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("n")), "node")
    )
    blocks = families.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = (
        families.join(blocks, "component")
        .select(F.col("node").alias("doc_id"), "component", "blocks",
                F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    )
    tasks = (
        docs.select("doc_id", "text").where("text IS NOT NULL").join(members, "doc_id")
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "text", "component", "block",
                F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    )
    links = tasks.groupBy("component", "low", "high").applyInArrow(lambda table: _compare(table, percent), "a long, b long")
    class_of = linked.join(classes.drop("signature"), ["set_high", "set_low"])
    several = (
        class_of.groupBy("doc_id").agg(F.min("class_id").alias("_first"), F.max("class_id").alias("_last"))
        .where("_first <> _last").select("doc_id")
    )
    repeated = class_of.join(several, "doc_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    found = components(links.union(repeated)).withColumnRenamed("node", "class_id")
    named = classes.join(found, "class_id", "left").select(
        "set_high", "set_low", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        signed.drop("signature").join(named, ["set_high", "set_low"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
