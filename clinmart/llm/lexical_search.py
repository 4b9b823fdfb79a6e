"""Finds the documents that best match each query item by its words.

Each task indexes blocks of its documents: for every term of the items, the documents
that hold it. The terms are then dealt to a few owners, rare ones first. For each block
of documents a bundle travels from owner to owner and carries, for every item, the
scores that its documents have so far. An owner brings the postings of its terms to the
bundle and adds their whole-number shares. Documents that can no longer reach the best
ones of their block, whatever the owners ahead would add, leave the bundle; so the
bundles stay small and the result is exact. The last owner hands over the best
documents of every block, from which each item's best are chosen.

A term is a run of letters, digits and characters outside ASCII; A-Z are lower-cased.
Terms are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmart.llm.shingles import chunks, word_hashes
from clinmart.llm.text import read_table
from clinmart.sources.sinks import store_layer

BEST = 20
OWNERS = 4
#: Documents are indexed in blocks of so many, or fewer that hold so many postings.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 16_384, 4_000_000
#: Items are searched in turns of so many term occurrences; an item is never split.
TERMS_AT_ONCE = 200_000

#: No share of a term, before its weight, reaches this.
SHARE_LIMIT = 1_000_000

_BETWEEN = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])

_INDEX = pa.schema(
    [("block", pa.int64()), ("term", pa.int32()), ("places", pa.binary()), ("counts", pa.binary()),
     ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("documents", pa.int64()), ("length", pa.int64())]
)
_INDEX_DDL = "block long, term int, places binary, counts binary, doc_ids array<long>, lengths binary, documents long, length long"
_BUNDLE = "block long, doc_ids array<long>, lengths binary, items binary, places binary, scores binary"
_FOUND = "item int, doc_id long, score long"


class Queries(NamedTuple):
    """The items searched at once: their ids, the hashes of all their terms, and each item's terms with their counts."""

    item_ids: list[int | None]
    hashes: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]


class Figures(NamedTuple):
    """What scores need of all documents: how many have terms, all their terms, and each term's weight."""

    documents: int
    length: int
    weights: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, between=_BETWEEN)


def _queries(items: DataFrame) -> Iterator[Queries]:
    """All items in turns of limited size; no more than one partition of them is on the driver."""
    ids, found, size = [], [], 0

    def turn() -> Queries:
        hashes = np.unique(np.concatenate(found))
        own = [np.unique(np.searchsorted(hashes, f), return_counts=True) for f in found]
        return Queries(ids, hashes, [t for t, _ in own], [c for _, c in own])

    for item_id, text in items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit(""))).toLocalIterator():
        hashes, _ = _terms(pa.array([text]))
        if size and size + len(hashes) > TERMS_AT_ONCE:
            yield turn()
            ids, found, size = [], [], 0
        ids, found, size = [*ids, item_id], [*found, hashes], size + len(hashes)
    if size:
        yield turn()


def _indexer(hashes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Postings of the given terms: a row per block and term, and one per block with its documents."""

    def flush(number: int, parts: list[tuple]) -> pa.RecordBatch:
        doc_ids = [i for ids, *_ in parts for i in ids]
        lengths, places, terms, counts = (np.concatenate(c) for c in list(zip(*parts))[1:])
        order = np.argsort(terms, kind="stable")
        kept, first = np.unique(terms[order], return_index=True)
        cut = lambda a: [x.astype("<i4").tobytes() for x in np.split(a[order], first[1:])] if len(kept) else []
        columns = [
            [number] * (len(kept) + 1), [*kept, None], [*cut(places), None], [*cut(counts), None],
            *([None] * len(kept) + [x] for x in (doc_ids, lengths.astype("<i8").tobytes(), np.count_nonzero(lengths), lengths.sum())),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _INDEX)], schema=_INDEX)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, documents, postings = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            for first, texts in chunks(batch.column("text").fill_null("")):
                found, rows = _terms(texts)
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                hit = hashes[at] == found
                lengths = np.diff(rows)
                owner = np.repeat(np.arange(len(texts)), lengths)[hit]
                pairs, counts = np.unique(owner * len(hashes) + at[hit], return_counts=True)
                ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                parts.append((ids, lengths, documents + pairs // len(hashes), pairs % len(hashes), counts))
                documents, postings = documents + len(texts), postings + len(pairs)
                if documents >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield flush(number, parts)
                    number, parts, documents, postings = number + 1, [], 0, 0
        if parts:
            yield flush(number, parts)

    return index


def _figures(index: DataFrame, n_terms: int) -> tuple[Figures, np.ndarray]:
    """The figures of the corpus, and the number of documents that hold each term."""
    sizes = index.select(
        F.coalesce("term", F.lit(-1)).alias("term"), (F.octet_length("places") / 4).cast("long").alias("holders"),
        "documents", "length",
    )
    table = sizes.groupBy("term").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("holders", "documents", "length")]).toArrow()
    terms, holders = table["term"].to_numpy(), np.zeros(n_terms, dtype=np.int64)
    holders[terms[terms >= 0]] = table["holders"].to_numpy()[terms >= 0]
    documents, length = (int(table[c].to_numpy().sum()) for c in ("documents", "length"))
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], dtype=np.int64)
    return Figures(documents, length, weights), holders


def _owner_stage(queries: Queries, figures: Figures, owners: np.ndarray, owner: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds an owner's postings to the bundle of a block of documents; the last owner returns the best of them."""
    last = owner == OWNERS - 1
    own = [t[owners[t] == owner] for t in queries.terms]
    own_counts = [c[owners[t] == owner] for t, c in zip(queries.terms, queries.counts)]
    # The most that the owners ahead can add to a document.
    ahead = [int((c * figures.weights[t])[owners[t] > owner].sum()) * SHARE_LIMIT for t, c in zip(queries.terms, queries.counts)]

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        row = bundle.to_pylist()[0]
        lengths = np.frombuffer(row["lengths"], "<i8")
        norm = 12 * (75 + 25 * lengths * figures.documents // max(figures.length, 1))
        shares = {}
        for term, places, counts in zip(*(postings[c].to_pylist() for c in ("term", "places", "counts"))):
            places, counts = np.frombuffer(places, "<i4"), np.frombuffer(counts, "<i4").astype(np.int64)
            shares[term] = places, figures.weights[term] * (10**9 * counts // (1000 * counts + norm[places]))
        items, places, scores = (np.frombuffer(row[c], t) for c, t in (("items", "<i4"), ("places", "<i4"), ("scores", "<i8")))
        bounds = np.searchsorted(items, np.arange(len(own) + 1))
        left = []
        for item, (terms, repeats) in enumerate(zip(own, own_counts)):
            total = np.zeros(len(lengths), dtype=np.int64)
            carried = slice(bounds[item], bounds[item + 1])
            total[places[carried]] = scores[carried]
            for term, n in zip(terms.tolist(), repeats.tolist()):
                if term in shares:
                    total[shares[term][0]] += n * shares[term][1]
            kept = np.flatnonzero(total)
            if len(kept) > best:
                least = np.partition(total[kept], -best)[-best]
                kept = kept[total[kept] + ahead[item] >= least]
            left.append((np.full(len(kept), item), kept, total[kept]))
        items, places, scores = (np.concatenate(c) for c in zip(*left))
        if last:
            doc_ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(places))
            found = pa.table({"item": pa.array(items, pa.int32()), "doc_id": doc_ids, "score": pa.array(scores, pa.int64())})
            order = found.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
            sizes = np.bincount(items, minlength=len(own))
            place = np.arange(len(items)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            return order.filter(pa.array(place < best))
        packed = {"items": items.astype("<i4"), "places": places.astype("<i4"), "scores": scores.astype("<i8")}
        return pa.table(
            {c: bundle[c] for c in ("block", "doc_ids", "lengths")} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in packed.items()}
        )

    return add


def _search(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    spark = docs.sparkSession
    index = store_layer(docs.select("doc_id", "text").mapInArrow(_indexer(queries.hashes), _INDEX_DDL))
    figures, holders = _figures(index, len(queries.hashes))
    # Rare terms first; each owner has about as many postings.
    order = np.argsort(holders, kind="stable")
    owners = np.empty(len(holders), dtype=np.int64)
    owners[order] = np.minimum(OWNERS * (np.cumsum(holders[order]) - 1).clip(0) // max(int(holders.sum()), 1), OWNERS - 1)
    dealt = spark.createDataFrame(pa.table({"term": pa.array(range(len(owners)), pa.int32()), "owner": pa.array(owners)}))
    postings = index.where("term IS NOT NULL").select(F.col("block").alias("of_block"), "term", "places", "counts").join(F.broadcast(dealt), "term")
    none = F.lit(b"")
    bundles = index.where("term IS NULL").select("block", "doc_ids", "lengths", none.alias("items"), none.alias("places"), none.alias("scores"))
    for owner in range(OWNERS):
        stage = _owner_stage(queries, figures, owners, owner, best)
        held = postings.where(F.col("owner") == owner).groupBy("of_block")
        bundles = bundles.groupBy("block").cogroup(held).applyInArrow(stage, _FOUND if owner == OWNERS - 1 else _BUNDLE)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ids = spark.createDataFrame(pa.table({"item": pa.array(range(len(queries.item_ids)), pa.int32()), "item_id": pa.array(queries.item_ids, pa.int64())}))
    return bundles.withColumn("rank", rank).where(F.col("rank") <= best).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the best documents (doc_id, text) for each of items (item_id, text).

    Only documents that share a term with an item score, so an item can have fewer.
    Equal scores are ranked by doc_id, a missing one last. A missing text has no terms.
    Repeated documents are ranked one by one, and so are repeated items.
    """
    found = [_search(docs, queries, best) for queries in _queries(items)]
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found, none)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents that come nearest to each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
