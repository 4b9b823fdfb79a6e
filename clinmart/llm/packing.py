"""Packing of documents into fixed windows, next to lexically similar ones.

Documents are tokenized and stored once, while the documents that hold each token
are counted over the whole corpus. A few random orders of the vocabulary, in which
rare tokens tend to come first, then place every document: its first token in each
order is its key, and two documents share a key as often as they share rare tokens.
The corpus is sorted by these keys, so similar documents from anywhere in it become
neighbours; a key that very many documents have is spread over several tasks.

Each task cuts its sorted documents into shards of limited size and builds a BM25
inverted index over each shard, weighted by the corpus counts. The first unused
document seeds a window; the index ranks the unused documents against it, and the
best ones fill the window, whole where they fit and the last one cut. What is cut
off seeds the next window, so only the last window of a task can stay short.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clinmart.llm.text import read_table
from clinmart.sources.sinks import store_layer

WINDOW = 2048
END_ID = 1
SHARD_DOCUMENTS = 512
SHARD_TOKENS = 2_000_000
K1, B = 1.2, 0.75
ORDERS = 3
#: Odd, so that multiplying by it modulo 2^63 gives every sequence another number.
SCATTER = 0x1E3779B97F4A7C15
CACHED_WORDS = 800_000
VOCABULARY_FILE = "word_bpe_49k.json"


class Numbering(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class WordTokenizer:
    """Token ids of texts for a lower-case byte-level vocabulary that never joins characters across spaces.

    Words repeat, so each is encoded once and looked up afterwards. The punctuation
    after a word is encoded apart, as the vocabulary splits it off anyway. Normalisation
    and splitting leave a word of small letters as it is, so such words go straight to
    the merges. A text that holds a special token's string is encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._any, self._letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.size = self._any.get_vocab_size()
        self._special = "|".join(re.escape(t.content) for t in self._any.get_added_tokens_decoder().values())
        self._letters.normalizer = normalizers.Sequence([])
        self._letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self._words = Numbering()
        self._starts, self._sizes = np.empty((2, 0), dtype=np.int32)
        self._ids = np.empty(0, dtype=np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of new words."""
        words = [w.lower() if w.isascii() else w for w in words]
        plain = [w.isalpha() and (w.isascii() or w == w.lower() and is_normalized("NFC", w)) for w in words]
        ids: list[list[int]] = [[]] * len(words)
        for tokenizer, wanted in ((self._letters, True), (self._any, False)):
            at = [i for i, p in enumerate(plain) if p == wanted]
            encoded = tokenizer.encode_batch_fast([words[i] for i in at], add_special_tokens=False)
            for i, e in zip(at, encoded):
                ids[i] = e.ids
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        self._starts = np.concatenate([self._starts, (len(self._ids) + np.cumsum(sizes) - sizes).astype(np.int32)])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for NULL."""
        if len(self._words) > CACHED_WORDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        apart = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), r"([A-Za-z])([!#$%&*,.:;?]+)( |$)", r"\1 \2\3")
        words = pc.split_pattern(apart, " ")
        found, known = words.flatten().dictionary_encode(), len(self._words)
        numbers = np.fromiter(map(self._words.__getitem__, found.dictionary.to_numpy(zero_copy_only=False)), np.int32, len(found.dictionary))
        self._learn(list(islice(self._words, known, None)))
        at = numbers[found.indices.to_numpy()]
        sizes = self._sizes[at]
        ends = np.cumsum(sizes)
        # Where the ids of each word lie, less where they go.
        shift = np.repeat((self._starts[at] - ends + sizes).astype(np.int32), sizes)
        ids = self._ids[np.arange(len(shift), dtype=np.int32) + shift]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        out = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        special = pc.match_substring_regex(texts, self._special).to_numpy(zero_copy_only=False) if self._special else []
        for row in np.flatnonzero(special):
            out[row] = np.array(self._any.encode(texts[row].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
        return out


@lru_cache(maxsize=1)
def _worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps the words it knows from task to task."""
    return WordTokenizer(path)


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents: the rarity of each token id and the mean length."""

    rarity: np.ndarray
    mean_length: float


def corpus_figures(holders: np.ndarray, documents: int, tokens: int) -> Corpus:
    """The figures of a corpus from the number of documents that hold each token id."""
    # A term found in half of the documents or more tells nothing apart and has no weight.
    rarity = np.maximum(np.log((documents - holders + 0.5) / (holders + 0.5)), 0.0)
    return Corpus(rarity, tokens / max(documents, 1))


def count_holders(documents: list[np.ndarray], size: int) -> np.ndarray:
    """How many of the documents hold each token id below size."""
    holders, last = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for ids in documents:
        places = np.arange(len(ids))
        last[ids] = places
        holders[ids[last[ids] == places]] += 1
    return holders


def token_orders(rarity: np.ndarray) -> np.ndarray:
    """ORDERS random orders of the token ids, as the place of each id; the chance to come early grows with rarity."""
    noise = np.random.default_rng(0).exponential(size=(ORDERS, len(rarity)))
    waits = np.divide(noise, rarity, out=np.full_like(noise, np.inf), where=rarity > 0)
    return np.argsort(np.argsort(waits, axis=1, kind="stable"), axis=1).astype(np.int32)


class Bm25Index:
    """An inverted index from token ids to documents with their BM25 weights."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus):
        found = [np.unique(d, return_counts=True) for d in documents]
        self.terms = [t for t, _ in found]
        sizes = np.array([len(t) for t in self.terms])
        owner, terms = np.repeat(np.arange(len(documents)), sizes), np.concatenate(self.terms)
        counts = np.concatenate([c for _, c in found]).astype(np.float64)
        order = np.argsort(terms, kind="stable")
        self.vocabulary, first, spread = np.unique(terms[order], return_index=True, return_counts=True)
        rarity = corpus.rarity[self.vocabulary]
        lengths = np.array([len(d) for d in documents], dtype=np.float64)
        norm = K1 * (1 - B + B * lengths / corpus.mean_length)
        self.owner = owner[order]
        counts = counts[order]
        self.weight = np.repeat(rarity, spread) * counts * (K1 + 1) / (counts + norm[self.owner])
        self.first, self.spread = first, np.where(rarity > 0, spread, 0)
        self.size = len(documents)

    def scores(self, document: int) -> np.ndarray:
        """The relevance of every document to the given one."""
        at = np.searchsorted(self.vocabulary, self.terms[document])
        spread = self.spread[at]
        ends = np.cumsum(spread)
        postings = np.repeat(self.first[at] - ends + spread, spread) + np.arange(ends[-1])
        return np.bincount(self.owner[postings], self.weight[postings], self.size)


def fill_windows(
    documents: list[np.ndarray], window: int, last: bool, corpus: Corpus | None = None, names: list[int | None] | None = None
) -> tuple[list[list[tuple[int, int, int]]], dict[int, int]]:
    """Windows as lists of (document, start, length), and the unused documents with their first unused token.

    All windows are full. Only with last set is everything used, and the final one may be short.
    Without corpus, the documents are the corpus. Documents with the same name, None
    aside, are repeats and share a window only when nothing else is left.
    """
    if corpus is None:
        size = 1 + max(int(d.max()) for d in documents)
        corpus = corpus_figures(count_holders(documents, size), len(documents), sum(map(len, documents)))
    index = Bm25Index(documents, corpus)
    repeats: dict[int, list[int]] = {}
    for i, name in enumerate(names or []):
        if name is not None:
            repeats.setdefault(name, []).append(i)
    used, sizes = np.zeros(len(documents), dtype=np.int64), np.array([len(d) for d in documents])
    left, total, seed, out = sizes.copy(), int(sizes.sum()), -1, []
    while total >= window or (last and total):
        if seed < 0 or not left[seed]:
            seed = int(np.argmax(left > 0))
        pieces, space, next_seed, ranked = [], window, -1, None
        fresh = np.ones(len(documents), dtype=bool)
        pick = seed
        while True:
            take = min(space, int(left[pick]))
            pieces.append((pick, int(used[pick]), take))
            used[pick] += take
            left[pick] -= take
            space -= take
            total -= take
            if left[pick]:
                next_seed = pick
            if not space or not total:
                break
            if ranked is None:
                scores = index.scores(seed)
                ranked = np.argsort(-scores, kind="stable")
            if names and names[pick] is not None:
                fresh[repeats[names[pick]]] = False
            unused = ranked[left[ranked] > 0]
            others = unused[fresh[unused]]
            unused = others if len(others) else unused
            whole = unused[left[unused] <= space]
            pick = int(whole[0] if len(whole) else unused[0])
        out.append(pieces)
        seed = next_seed
    return out, {int(i): int(used[i]) for i in np.flatnonzero(left)}


_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def tokenize_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ids, the token ids in the smallest type that the vocabulary fits, for every row of docs.

    One more row per task has figures: the number of its documents that hold each
    token id, then the number of documents and that of tokens.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(vocabulary)
        figures = np.zeros(tokenizer.size + 2, dtype=np.int64)
        kind, types = _id_type(tokenizer.size), [pa.int64(), pa.binary(), pa.list_(pa.int64())]
        row = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "ids", "figures"])
        for batch in batches:
            for first in range(0, len(batch), SHARD_DOCUMENTS):
                part = batch.slice(first, SHARD_DOCUMENTS)
                found = [np.append(ids, np.uint32(END_ID)).astype(kind) for ids in tokenizer.encode(part.column("text"))]
                figures += [*count_holders(found, tokenizer.size), len(found), sum(map(len, found))]
                yield row(part.column("doc_id").to_pylist(), [ids.tobytes() for ids in found], [None] * len(found))
        if figures.any():
            yield row([None], [None], [figures])

    return docs.select("doc_id", "text").mapInArrow(tokenize, "doc_id long, ids binary, figures array<long>")


def _id_type(size: int) -> np.dtype:
    return np.min_scalar_type(max(size - 1, 0)).newbyteorder("<")


def _gather_figures(tokenized: DataFrame) -> np.ndarray:
    """The sum of all tasks' figures; at most a row per token id reaches the driver."""
    rows = tokenized.where("figures IS NOT NULL").select(F.posexplode("figures").alias("at", "n"))
    table = rows.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    figures = np.zeros(max(len(table), 2), dtype=np.int64)
    figures[table["at"].to_numpy()] = table["n"].to_numpy()
    return figures


def _place_key(orders: np.ndarray, kind: np.dtype) -> Callable[[Column], Column]:
    """The places of a document's first tokens in all orders, as one number."""

    @F.arrow_udf(LongType())
    def key(ids: pa.Array) -> pa.Array:
        keys = np.zeros(len(ids), dtype=np.int64)
        for first in range(0, len(ids), SHARD_DOCUMENTS):
            documents = [np.frombuffer(raw.as_buffer(), kind) for raw in ids.slice(first, SHARD_DOCUMENTS)]
            starts, tokens = np.cumsum([0, *map(len, documents[:-1])]), np.concatenate(documents)
            for places in orders:
                part = keys[first : first + len(documents)]
                part[:] = (part << 63 // ORDERS) | np.minimum.reduceat(places[tokens], starts)
        return pa.array(keys)

    return key


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Every piece of every document (doc_id, text) with its place in a sequence.

    ids holds the piece's token ids as little-endian 32-bit numbers. A document's
    ids end with END_ID, which is all that a NULL or blank text has. Repeated rows
    are packed one by one, in different sequences where possible. sequence_id is
    unique, and sequences in its order mix all subjects, while rows are stored by
    likeness; offset counts tokens from the sequence's start. Sequences shorter than
    the window are left for the reader to pad.
    """
    tokenized = store_layer(tokenize_documents(docs, vocabulary))
    *holders, documents, tokens = _gather_figures(tokenized)
    corpus, kind = corpus_figures(np.array(holders), int(documents), int(tokens)), _id_type(len(holders))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        waiting: list[tuple[int | None, np.ndarray, int]] = []

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal waiting, number
            names = [doc_id for doc_id, _, _ in waiting]
            windows, unused = fill_windows([ids[done:] for _, ids, done in waiting], window, last, corpus, names)
            rows = []
            for pieces in windows:
                offset, sequence = 0, number * SCATTER % (1 << 63)
                for i, start, length in pieces:
                    doc_id, ids, done = waiting[i]
                    part = ids[done + start : done + start + length].astype("<u4")
                    rows.append((doc_id, done + start, length, part.tobytes(), len(ids), sequence, offset))
                    offset += length
                number += 1
            waiting = [(waiting[i][0], waiting[i][1], waiting[i][2] + used) for i, used in unused.items()]
            columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

        # An index pays only when it can fill a window, and when many documents are new to it.
        added = size = 0
        for batch in batches:
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                waiting.append((doc_id, np.frombuffer(raw.as_py(), kind), 0))
                added, size = added + 1, size + len(waiting[-1][1])
                if added >= SHARD_DOCUMENTS and size >= window or size >= SHARD_TOKENS:
                    yield flush(False)
                    added, size = 0, sum(len(ids) - done for _, ids, done in waiting)
        if waiting:
            yield flush(True)

    key = _place_key(token_orders(corpus.rarity), kind)
    placed = tokenized.where("figures IS NULL").select(
        "doc_id", "ids", key("ids").alias("key"), F.xxhash64(F.monotonically_increasing_id()).alias("salt")
    )
    near = placed.repartitionByRange("key", "salt").sortWithinPartitions("key", "salt")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return near.select("doc_id", "ids").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every stored document lies, with a checksum of its token ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY_FILE))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
