"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language with Spark; the resulting matrix of log
probabilities has a fixed size per language and goes to every task.  Texts are
scored in numpy over a chunk of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.llm.words import text_chunks
from linkgraph.session import join_path

BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
UNDETERMINED = "und"
# About so many different labelled texts per language are used for training.
TRAINING_DOCUMENTS = 2000

_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


class LanguageModel(NamedTuple):
    """Languages in order, their log priors, and log probabilities per n-gram bucket."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray  # BUCKETS rows, then one row of zeros for n-grams that don't count


def letter_table() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its lower-case form where that is one character."""
    letters = np.zeros(0x110000, bool)
    lower = np.arange(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            letters[point] = True
            if len(small := char.lower()) == 1:
                lower[point] = ord(small)
    return letters, lower


def _documents(texts: pa.Array, tables: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
    """Per chunk: buckets of each n-gram length, document offsets, and whether each document has a letter."""
    letters, lower = tables
    for _, data, offsets in text_chunks(texts):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        # Offsets in characters: bytes that don't continue a character begin one.
        heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        bounds = heads[offsets]
        has_letter = np.diff(np.concatenate([[0], np.cumsum(letters[points])])[bounds]) > 0
        small = lower[points]
        grams = []
        for size in NGRAMS:
            if len(small) < size:
                continue
            value = np.full(len(small), size, np.uint32)
            for k in range(size):
                value[:len(small) - k] = (value[:len(small) - k] ^ small[k:]) * _FACTORS[k]
            bucket = ((value ^ (value >> np.uint32(15))) & np.uint32(BUCKETS - 1)).astype(np.int32)
            for k in range(1, size):  # n-grams that run into the next document
                ends = bounds[1:] - k
                bucket[ends[ends >= bounds[:-1]]] = BUCKETS
            grams.append(bucket)
        yield grams, bounds, has_letter


def train_language_model(documents: DataFrame, text: str = "text", language: str = "lang",
                         per_language: int = TRAINING_DOCUMENTS, smoothing: float = 0.5) -> LanguageModel:
    """Learn from labelled rows; those without a text or a language don't count.

    Each language contributes about ``per_language`` different texts, chosen by
    a hash; copies count once.  The driver receives at most BUCKETS counts per
    language.  Without any labelled row the model knows no language.
    """
    labelled = documents.select(F.col(text).alias("t"), F.col(language).alias("l")).where("t is not null and l is not null")
    sizes = {r["l"]: r["n"] for r in labelled.groupBy("l").agg(F.count_distinct(F.xxhash64("t")).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((BUCKETS + 1, 0), np.float32))
    shares = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))))
    draw = F.shiftrightunsigned(F.xxhash64("t"), 11) / F.lit(float(1 << 53))
    sample = labelled.where(draw < shares[F.col("l")]).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS + 1), np.int64)
        tables = letter_table()
        places = {name: k for k, name in enumerate(languages)}
        for batch in batches:
            rows = np.array([places[name] for name in batch.column("l").to_pylist()])
            for grams, bounds, _ in _documents(batch.column("t"), tables):
                owner = np.repeat(rows[:len(bounds) - 1], np.diff(bounds))
                rows = rows[len(bounds) - 1:]
                for bucket in grams:
                    found = np.bincount(owner * (BUCKETS + 1) + bucket, minlength=totals.size)
                    totals += found.reshape(totals.shape)
        owner, bucket = np.nonzero(totals[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(bucket), pa.array(totals[owner, bucket])],
                                         names=["owner", "bucket", "n"])

    counted = sample.mapInArrow(count, "owner long, bucket long, n long").groupBy("owner", "bucket").agg(F.sum("n").alias("n"))
    totals = np.full((BUCKETS, len(languages)), smoothing)
    for owner, bucket, n in counted.collect():
        totals[bucket, owner] += n
    weights = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    weights[:BUCKETS] = np.log(totals / totals.sum(axis=0))
    # Languages count alike however many documents they have: a hot one must not draw short texts.
    return LanguageModel(languages, np.full(len(languages), -np.log(len(languages))), weights)


def predict_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                     prediction: str = "lang_pred", score: str = "score",
                     evidence: str | None = None) -> DataFrame:
    """Add the likeliest language and its probability, 0 to 1, to every row.

    A null text, one without a letter, and any text under a model without
    languages are ``und`` with score 0.  ``evidence`` names a further column:
    how much likelier an n-gram of the text is in that language than under
    an even spread over all buckets, as a mean logarithm.  New columns
    replace those of the same name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    new = [prediction, score, *([evidence] if evidence else [])]
    keep = [f for f in documents.schema if f.name not in new]
    schema = T.StructType([*keep, T.StructField(prediction, T.StringType()),
                           *(T.StructField(name, T.DoubleType()) for name in new[1:])])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, priors, weights = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        tables = letter_table()
        by_language = np.ascontiguousarray(weights.T)
        for batch in batches:
            best, sure, mean = [], [], []
            for grams, bounds, has_letter in _documents(batch.column(text), tables):
                some = np.flatnonzero(np.diff(bounds))
                logs = np.zeros((len(has_letter), len(languages)))
                # One language at a time, so that a long text needs room for one number per letter.
                for bucket in grams if len(some) else []:
                    for k, column in enumerate(by_language):
                        logs[some, k] += np.add.reduceat(column[bucket], bounds[some], dtype=np.float64)
                n = sum(np.add.reduceat((b < BUCKETS).astype(np.int64), bounds[some]) for b in grams) if len(some) else 0
                sizes = np.ones(len(has_letter))
                sizes[some] = n
                known = has_letter & bool(languages)
                if languages:
                    posterior = logs + priors
                    top = posterior.argmax(axis=1)
                    odds = np.exp(posterior - posterior.max(axis=1, keepdims=True)).sum(axis=1)
                    gain = logs.max(axis=1) / sizes + np.log(BUCKETS)
                else:
                    top, odds, gain = np.zeros(len(known), int), np.ones(len(known)), np.zeros(len(known))
                best.append(names[np.where(known, top, len(languages))])
                sure.append(np.where(known, 1 / odds, 0.0))
                mean.append(np.where(known, gain, 0.0))
            made = [pa.array(np.concatenate(best or [names[:0]]), pa.string()), pa.array(np.concatenate(sure or [np.empty(0)])),
                    pa.array(np.concatenate(mean or [np.empty(0)]))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in keep), *made[:len(new)]], names=schema.names)

    return documents.mapInArrow(predict, schema)


def keep_known_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Drop rows without a recognisable language.

    Those are texts that are null or without a letter, and texts whose
    n-grams are no likelier in any language than in an even spread.
    """
    prediction, score, evidence = (f"{name}_of_{text}" for name in ("language", "score", "evidence"))
    marked = predict_language(documents, model, text, prediction, score, evidence)
    return marked.where((F.col(prediction) != UNDETERMINED) & (F.col(evidence) > 0)).select(*documents.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of the rows is held out from training."""
    documents = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = train_language_model(documents.where("not held_out"))
    return predict_language(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
