"""Document quality by co-training on two views of a document.

One classifier reads the text (letter frequencies, repetition, line and word
lengths), the other the metadata (language, source, length). Both start from the
labelled documents. In each round a view labels all other documents that it is sure
about, and the other view learns from them. Held-back labels then calibrate both
views and weigh them against each other, and the joint model scores every document.

Each round is a pass of Spark over the whole corpus. What a view learns from are sums
over the documents: the slope of its loss, and a bound on the curvature, which make a
quadratic that the loss never exceeds. So the driver holds the features of at most
LABELLED labelled documents and a few matrices, whatever the corpus. The sums are
whole numbers, so they don't depend on the order in which tasks end.

Repeated rows are scored one by one and count in every round; of a labelled
document, the row that is first by text counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.llm.shingles import chunks, word_hashes
from clinmart.llm.text import read_table

LABELLED = 4_000
ROUNDS = 3
CONFIDENT = 0.95
#: All documents that a view labels for the other weigh as much as this share of the labelled ones, in each class.
TAUGHT_SHARE = 0.4
THRESHOLD = 0.5
HELD_BACK = 0.25
HASHED_METADATA = 64
#: Sums are kept in units of this size.
UNIT = 2.0**-20


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of byte shares and repetition figures for each text."""
    rows = []
    for _, part in chunks(texts.fill_null("")):
        part = part.cast(pa.large_string())
        offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        raw = np.frombuffer(part.buffers()[2] or b"", dtype=np.uint8)
        words, bounds = word_hashes(part, lower=False)
        for i in range(len(part)):
            data, own = raw[offsets[i] : offsets[i + 1]], words[bounds[i] : bounds[i + 1]]
            counts, n = np.bincount(data, minlength=256), max(len(data), 1)
            shares = np.sqrt(np.concatenate([counts[:128], [counts[128:].sum()]]) / n)
            pairs = own[1:] ^ (own[:-1] << np.uint64(1))
            different = [len(np.unique(x)) / max(len(x), 1) for x in (own, pairs)]
            rows.append([*shares, *different, np.log1p(len(own)) / 10, np.log1p(n / (counts[10] + 1)) / 10])
    return np.array(rows, dtype=np.float64).reshape(-1, 133)


def metadata_features(langs: list, sources: list, sizes: list) -> np.ndarray:
    """Hashed language and source, and the length on a log scale. Missing values are values of their own."""
    out = np.zeros((len(langs), HASHED_METADATA + 2))
    for i, (lang, source, size) in enumerate(zip(langs, sources, sizes)):
        for value in (f"lang={lang}", f"source={source}"):
            out[i, zlib.crc32(value.encode()) % HASHED_METADATA] = 1
        out[i, -2:] = (size is None, np.log1p(max(size or 0, 0)) / 10)
    return out


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


@dataclass
class Lesson:
    """What documents labelled by the other view add to the loss: at most a quadratic around the weights ``at``."""

    at: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


@dataclass
class Logistic:
    """Logistic regression with an L2 penalty, fitted by Newton's method."""

    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, lesson: Lesson | None = None) -> Logistic:
        x = _with_constant(x)
        weights = np.zeros(x.shape[1])
        ridge = penalty * np.eye(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - y) + ridge @ weights
            curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge
            if lesson:
                slope += lesson.slope + lesson.curvature @ (weights - lesson.at)
                curvature += lesson.curvature
            step = np.linalg.solve(curvature, slope)
            weights -= step
            if np.abs(step).max() < 1e-6:
                break
        return cls(weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit))


@dataclass
class QualityModel:
    """The two views and their calibrated combination."""

    text: Logistic
    metadata: Logistic
    text_scale: Logistic
    metadata_scale: Logistic
    joint: Logistic

    @classmethod
    def calibrated(cls, models: list[Logistic], views: list[np.ndarray], labels: np.ndarray) -> QualityModel:
        """Combines the two models by documents that neither has seen."""
        logits = [m.logit(x)[:, None] for m, x in zip(models, views)]
        scales = [Logistic.fit(x, labels, 1.0) for x in logits]
        both = np.column_stack([s.logit(x) for s, x in zip(scales, logits)])
        return cls(*models, *scales, Logistic.fit(both, labels, 1.0))

    def score(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chances of good quality by text, by metadata and by both."""
        a = self.text_scale.logit(self.text.logit(text)[:, None])
        b = self.metadata_scale.logit(self.metadata.logit(metadata)[:, None])
        return _chance(a), _chance(b), _chance(self.joint.logit(np.column_stack([a, b])))


def _views(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = table.column("text")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return text_features(texts), metadata_features(*(table.column(c).to_pylist() for c in ("lang", "source", "n_chars")))


def _labelled_features(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, labels and both views of at most LABELLED labelled documents, in random but fixed order."""
    order = F.xxhash64(F.lit("sample"), "doc_id")
    known = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(order, "doc_id").limit(LABELLED)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[r.astype("<f4").tobytes() for r in x] for x in _views(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                ["doc_id", "quality", "text", "metadata"],
            )

    first = F.min(F.struct("text", "lang", "source", "n_chars")).alias("row")
    rows = docs.join(F.broadcast(known), "doc_id").groupBy("doc_id", "quality").agg(first).select("doc_id", "quality", "row.*")
    found = rows.mapInArrow(features, "doc_id long, quality int, text binary, metadata binary").toArrow()
    ids = found.column("doc_id").to_numpy()
    shuffled = np.lexsort((ids, ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    views = [
        np.frombuffer(b"".join(found.column(c).to_pylist()), dtype="<f4").reshape(len(ids), -1)[shuffled].astype(np.float64)
        for c in ("text", "metadata")
    ] if len(ids) else []
    return ids[shuffled], found.column("quality").to_numpy()[shuffled], views


def _lessons(docs: DataFrame, models: list[Logistic], labelled: np.ndarray, weights: tuple[float, float]) -> list[Lesson]:
    """What each view learns from all documents that the other one is sure about, except the labelled ones.

    In each class, the documents together weigh as much as ``weights`` says, or one each if they are fewer.
    """
    sizes = [len(m.weights) for m in models]
    # The curvature is symmetric, so half of it is enough.
    halves = [np.triu_indices(d) for d in sizes]
    lengths = [1 + d + len(half[0]) for d, half in zip(sizes, halves)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each pupil and class: the number of documents, the slope, and the curvature.
        total = [np.zeros((2, n)) for n in lengths]
        for batch in batches:
            new = ~np.asarray(pc.is_in(batch.column("doc_id"), value_set=pa.array(labelled, pa.int64())))
            views = _views(batch)
            for pupil, teacher in ((0, 1), (1, 0)):
                chance = _chance(models[teacher].logit(views[teacher]))
                for label, sure in enumerate((chance <= 1 - CONFIDENT, chance >= CONFIDENT)):
                    x = views[pupil][new & sure]
                    missed, x = _chance(models[pupil].logit(x)) - label, _with_constant(x)
                    # p * (1 - p) is at most a quarter.
                    total[pupil][label] += np.concatenate([[len(x)], missed @ x, (x.T @ x)[halves[pupil]] / 4])
        values = np.rint(np.concatenate([t.ravel() for t in total]) / UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.int64()))], ["sums"])

    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").mapInArrow(sums, "sums array<long>")
    entries = rows.select(F.posexplode("sums").alias("at", "value")).where("value <> 0")
    found = entries.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    flat = np.zeros(2 * sum(lengths))
    flat[found.column("at").to_numpy()] = found.column("value").to_numpy() * UNIT
    lessons = []
    for model, d, half, n in zip(models, sizes, halves, lengths):
        own, flat = np.split(flat, [2 * n])
        own = sum(part * min(1.0, w / max(part[0], 1.0)) for part, w in zip(own.reshape(2, -1), weights))
        curvature = np.zeros((d, d))
        curvature[half] = curvature.T[half] = own[d + 1 :]
        lessons.append(Lesson(model.weights, own[1 : d + 1], curvature))
    return lessons


def fit_quality_model(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """The model for docs (doc_id, text, lang, source, n_chars) and labels (doc_id, quality).

    None if the labels don't show both good and poor documents. Conflicting labels
    of one document count as poor.
    """
    ids, quality, views = _labelled_features(docs, labels)
    if min((quality == 0).sum(), (quality == 1).sum()) < 4:
        return None
    held = max(2, int(HELD_BACK * len(ids)))
    y, seen = quality[held:], [x[held:] for x in views]
    models = [Logistic.fit(x, y) for x in seen]
    weights = (TAUGHT_SHARE * (y == 0).sum(), TAUGHT_SHARE * (y == 1).sum())
    for _ in range(rounds):
        lessons = _lessons(docs, models, ids, weights)
        models = [Logistic.fit(x, y, lesson=lesson) for x, lesson in zip(seen, lessons)]
    return QualityModel.calibrated(models, [x[:held] for x in views], quality[:held])


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, text_score, metadata_score, quality_score and kept for every row of docs.

    Without a model all scores are NULL and everything is kept.
    """
    schema = "doc_id long, text_score double, metadata_score double, quality_score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(*_views(batch)) if model else [pa.nulls(len(batch), pa.float64())] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(s, pa.float64()) for s in scores)],
                ["doc_id", "text_score", "metadata_score", "quality_score"],
            )

    scored = docs.select("doc_id", "text", "lang", "source", "n_chars").mapInArrow(score, schema)
    return scored.withColumn("kept", F.coalesce(F.col("quality_score") >= threshold, F.lit(True)))


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores for every stored document, learned from the stored labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")))
