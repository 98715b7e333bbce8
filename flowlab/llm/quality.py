"""A text quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.shingles import mix, part_bounds, text_chunks, word_hashes
from flowlab.session import stored

#: Weights, one per hash value of an n-gram (a power of two), and the longest n-gram.
WEIGHTS, LONGEST = 1 << 18, 2
#: At most about this many labelled documents are used. One model learns from about DOCS_PER_MODEL of them, and
#: the models' weights are averaged.
TRAINING_DOCS, DOCS_PER_MODEL = 24_000, 3_000
#: Rates of the update rule, passes over the documents and documents per update.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 1e-4, 1e-4
PASSES, STEP = 6, 8
#: A text's features sum up to this, whatever its length.
SCALE = 20.0


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Learn weights that tell documents labelled 1 from those labelled 0.

    `docs` needs ``doc_id`` and ``text``, `labels` needs ``doc_id`` and ``label``; nothing but the text of a
    document becomes a feature. Null ids and labels other than 0 and 1 are left out. If more than
    `TRAINING_DOCS` are labelled, documents with the smallest hashes of their ids are used, about that many.
    Without labelled documents all weights are 0, and every text scores 0.5.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    labelled = labels.count()
    share = min(1.0, TRAINING_DOCS / max(1, labelled))
    models = max(1, round(share * labelled / DOCS_PER_MODEL))
    order = F.xxhash64("doc_id")
    chosen = stored(labels.where(F.pmod(order, F.lit(1 << 20)) < int(share * (1 << 20))), "labels")
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(models))
    fitted = rows.select(part.alias("part"), "text", "label").groupBy("part").applyInArrow(_fit, "n long, weights binary").collect()
    total = sum(n for n, _ in fitted)
    return sum((np.frombuffer(w, np.float32) * (n / total) for n, w in fitted), np.zeros(WEIGHTS, np.float32))


def score(docs: DataFrame, weights: np.ndarray, into: str = "score") -> DataFrame:
    """All columns of `docs` and `into`: how likely its whole ``text`` is labelled 1, from 0 to 1.

    Null and empty texts get the score of a text that says nothing for either label. If `docs` has a column
    named `into`, it is replaced.
    """
    docs = docs.drop(into)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scorer(weights.astype(np.float32), into), f"{schema}, `{into}` double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fifth that is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> np.ndarray:
    """Weights learned from the quality labels, without the held-out fifth."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn("label", F.col("quality"))
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Score every document's quality; `least` is the score from which a document counts as good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, quality_weights(spark, docs, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each chunk of texts: the weight index and row of every n-gram, and the number of rows.

    A word that follows itself gives the same n-gram whichever word it is, so that stuttering texts look alike.
    """
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, rows = part_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        owner = np.repeat(np.arange(end - first), np.diff(rows))
        places, owners, grams = [words], [owner], words
        for n in range(1, LONGEST):
            grams = np.where(words[n:] == words[n - 1:-1], np.uint64(n), mix(grams[:-1] + np.uint64(n)) + words[n:])
            same = owner[n:] == owner[:-n]
            places.append(mix(grams[same]))
            owners.append(owner[n:][same])
        index = np.concatenate(places) & np.uint64(WEIGHTS - 1)
        yield index.astype(np.int32), np.concatenate(owners).astype(np.int32), end - first


def _margins(index: np.ndarray, owner: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    counts = np.maximum(np.bincount(owner, minlength=n), 1)
    return SCALE * np.bincount(owner, weights[index], minlength=n) / counts + weights[0]


def _fit(docs: pa.Table) -> pa.Table:
    steps, z, squares, w = [], np.zeros(WEIGHTS), np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    n_docs = 0
    for batch in docs.to_batches():
        for at in range(0, len(batch), STEP):
            part = batch.slice(at, STEP)
            index, owner, before = [], [], 0
            for i, o, n in _features(part.column("text")):
                index.append(i)
                owner.append(o + before)
                before += n
            steps.append((np.concatenate(index), np.concatenate(owner), part.column("label").to_numpy()))
            n_docs += len(part)
    for _ in range(PASSES):
        for index, owner, label in steps:
            error = 1 / (1 + np.exp(-_margins(index, owner, len(label), w))) - label
            counts = np.maximum(np.bincount(owner, minlength=len(label)), 1)
            used, place = np.unique(np.append(index, 0), return_inverse=True)  # weight 0 is the same for all texts
            slope = np.bincount(place, np.append((SCALE * error / counts)[owner], error.sum()))
            rate = (np.sqrt(squares[used] + slope ** 2) - np.sqrt(squares[used])) / ALPHA
            z[used] += slope - rate * w[used]
            squares[used] += slope ** 2
            w[used] = np.where(np.abs(z[used]) > L1, -(z[used] - np.sign(z[used]) * L1)
                               / ((BETA + np.sqrt(squares[used])) / ALPHA + L2), 0)
    return pa.table({"n": [n_docs], "weights": [w.astype(np.float32).tobytes()]})


def _scorer(weights: np.ndarray, into: str) -> Callable:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            margins = [_margins(index, owner, n, weights) for index, owner, n in _features(texts)]
            margins = np.concatenate([*margins, np.empty(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))],
                                             [*batch.schema.names, into])
    return scored
