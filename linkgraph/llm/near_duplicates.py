"""Group near-duplicate documents by weighted MinHash.

A text is a set of five-word shingles, each weighted by how often it occurs
and how rare its words are.  Improved consistent weighted sampling draws
samples from that set such that two texts share a sample with a probability
equal to their weighted Jaccard similarity.  Bands of samples put similar texts
into common buckets.  Each text is compared with the first one of its buckets.

Where that fails, the bucket may hold other pairs, lost in a crowd that shares
a passage.  Its texts are sampled again, with weights that fall with the number
of texts in the crowd that have the same shingle: what the crowd shares hardly
counts then, and what only one text has is left out.  Connected components join
what the comparisons have linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.words import find_words, mix, text_chunks
from linkgraph.operators.components import connected_components
from linkgraph.session import join_path, scratch_dir

SHINGLE = 5
SIMILARITY = 0.8
# With a similarity of 0.8, all bands miss a pair once in 600 times.
BANDS, ROWS = 9, 3
# Document frequencies are counted per hashed word, so their table has a fixed size.
WORD_BUCKETS = 1 << 18
# Texts that share a bucket meet again in finer ones, by size in steps of this ratio.
SIZE_STEP = 1.1
# Shingles of texts in crowds are counted per hash, so their table has a fixed size too.
SHINGLE_BUCKETS = 1 << 20
# Samples of each text in a crowd; one in common is enough to be compared.
CROWD_SAMPLES = 16

_HASH_BITS = np.uint64(44)
_LEVELS = 1 << 16
_ROUNDING = 1e-5  # room for rounding errors in sums of weights


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, 1 - (1 + x) * exp(-x), in the middle of each level."""
    share = (np.arange(_LEVELS) + 0.5) / _LEVELS
    low, high = np.zeros(_LEVELS), np.full(_LEVELS, 40.0)
    for _ in range(50):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low.astype(np.float32)


def count_word_documents(documents: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many documents each hashed word occurs, and how many documents there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(WORD_BUCKETS + 1, np.int64)  # the last entry counts documents
        for batch in batches:
            totals[-1] += batch.num_rows
            for _, data, offsets in text_chunks(batch.column(0)):
                words = find_words(data, offsets)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
                seen = np.unique(owner * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
                totals[:-1] += np.bincount(seen % WORD_BUCKETS, minlength=WORD_BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "n"])

    counted = documents.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(WORD_BUCKETS + 1, np.int64)
    for bucket, n in counted.collect():
        totals[bucket] = n
    return totals[:-1], int(totals[-1])


def rarity(counts: np.ndarray, documents: int) -> np.ndarray:
    """Smoothed inverse document frequency per hashed word, from 1 (in every document) to 2."""
    return (1 + np.log((documents + 1) / (counts + 1)) / np.log(documents + 2)).astype(np.float32)


def weighted_shingles(texts: pa.Array, rare: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of documents: distinct shingles, their weights, and each document's slice of them.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    for _, data, offsets in text_chunks(texts):
        words = find_words(data, offsets)
        sizes = np.diff(words.bounds)
        taken = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
        first = np.cumsum(taken) - taken
        owner = np.repeat(np.arange(len(sizes)), taken)
        at = np.arange(len(owner)) - first[owner] + words.bounds[owner]
        value = rare[(words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)]
        shingle, weight = np.zeros(len(at), np.uint64), np.zeros(len(at), np.float32)
        end = words.bounds[owner + 1]
        for k in range(SHINGLE):
            inside = at + k < end
            place = np.where(inside, at + k, 0)
            shingle = mix(shingle + np.where(inside, words.hashes[place], np.uint64(k + 1))) if len(at) else shingle
            weight += np.where(inside, value[place], 0)
        weight /= np.minimum(sizes, SHINGLE)[owner]
        keys = (owner.astype(np.uint64) << _HASH_BITS) | (shingle >> (np.uint64(64) - _HASH_BITS))
        keys, where, times = np.unique(keys, return_index=True, return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(sizes) + 1, dtype=np.uint64) << _HASH_BITS)
        yield keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), weight[where] * times.astype(np.float32), bounds


def _samples(keys: np.ndarray, weights: np.ndarray, heads: np.ndarray, numbers: range, gamma: np.ndarray,
             log_gamma: np.ndarray) -> np.ndarray:
    """The consistent weighted samples with these numbers, of each slice of shingles that begins at ``heads``."""
    out = np.empty((len(heads), len(numbers)), np.uint64)
    log_weight = np.log(weights)
    mask = np.uint64(_LEVELS - 1)
    for k, number in enumerate(numbers):
        draw = mix(keys + np.uint64(number << int(_HASH_BITS)))
        r = gamma[draw & mask]
        beta = ((draw >> np.uint64(16)) & mask).astype(np.float32) * np.float32(1 / _LEVELS)
        step = np.floor(log_weight / r + beta)
        rank = log_gamma[(draw >> np.uint64(32)) & mask] - r * (step - beta + 1)
        # Floats in the order of unsigned integers, above a name for the shingle and its step.
        bits = rank.astype(np.float32).view(np.uint32)
        order = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        name = ((draw >> np.uint64(20)) + step.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat((order << np.uint64(32)) | name, heads) & np.uint64(0xFFFFFFFF)
    return out


def sign_documents(documents: DataFrame, rare: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, words, size, buckets`` per document: a hash of all its words, its total weight, and a bucket per band.

    Texts without words are left out: they resemble nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rare)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gamma = _gamma_quantiles()
        log_gamma = np.log(gamma)
        for batch in batches:
            done, rows = 0, []
            for keys, weights, bounds in weighted_shingles(batch.column(1), shared.value):
                some = np.flatnonzero(np.diff(bounds))
                if len(some):
                    heads = bounds[some]
                    samples = _samples(keys, weights, heads, range(BANDS * ROWS), gamma, log_gamma)
                    buckets = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        buckets = mix(buckets + samples[:, k::ROWS])
                    # Equal sets of weighted shingles; equal texts always have them.
                    whole = np.add.reduceat(mix(keys) * weights.view(np.uint32).astype(np.uint64), heads)
                    rows.append((some + done, mix(whole), np.add.reduceat(weights, heads), buckets))
                done += len(bounds) - 1
            if rows:
                at, whole, size, buckets = (np.concatenate(part) for part in zip(*rows))
                lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32),
                                                 pa.array(buckets.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(whole.view(np.int64)), pa.array(size.astype(np.float64)), lists],
                    names=["id", "words", "size", "buckets"])

    return documents.select(F.col(key).cast("long"), text).mapInArrow(
        sign, "id long, words long, size double, buckets array<long>")


def weighted_similarity(pairs: DataFrame, rare: np.ndarray) -> DataFrame:
    """Weighted Jaccard similarity of the texts ``left_text`` and ``right_text`` of each pair ``a, b``."""
    shared = pairs.sparkSession.sparkContext.broadcast(rare)

    def sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for keys, weights, bounds in weighted_shingles(texts, shared.value):
            for low, high in zip(bounds, bounds[1:]):
                yield keys[low:high], weights[low:high]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for (a, x), (b, y) in zip(sets(batch.column("left_text")), sets(batch.column("right_text"))):
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                common = float(np.minimum(x[i], y[j]).sum())
                out.append(common / max(float(x.sum()) + float(y.sum()) - common, 1e-9))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(out, pa.float64())],
                                             names=["a", "b", "similarity"])

    return pairs.select("a", "b", "left_text", "right_text").mapInArrow(compare, "a long, b long, similarity double")


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def crowd_buckets(texts: DataFrame, rare: np.ndarray) -> DataFrame:
    """``id, bucket``: where texts ``id, said`` meet that have more in common than a crowd has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SHINGLE_BUCKETS, np.int64)
        for batch in batches:
            for keys, _, _ in weighted_shingles(batch.column(0), rarities.value):
                totals += np.bincount((keys % np.uint64(SHINGLE_BUCKETS)).astype(np.int64), minlength=SHINGLE_BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["place", "n"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare, places, counts = again.value
        texts_with = np.zeros(SHINGLE_BUCKETS, np.float32)
        texts_with[places] = counts
        gamma = _gamma_quantiles()
        log_gamma = np.log(gamma)
        numbers = range(BANDS * ROWS, BANDS * ROWS + CROWD_SAMPLES)
        for batch in batches:
            done = 0
            for keys, weights, bounds in weighted_shingles(batch.column(1), rare):
                n = texts_with[(keys % np.uint64(SHINGLE_BUCKETS)).astype(np.int64)]
                shared = n > 1
                some, heads = np.unique(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[shared], return_index=True)
                if len(some):
                    samples = _samples(keys[shared], weights[shared] / n[shared], heads, numbers, gamma, log_gamma)
                    buckets = mix(samples + (np.array(numbers, np.uint64) << np.uint64(32)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.repeat(some + done, len(numbers)))), pa.array(buckets.ravel().view(np.int64))],
                        names=["id", "bucket"])
                done += len(bounds) - 1

    context = texts.sparkSession.sparkContext
    rarities = context.broadcast(rare)
    counted = (texts.select("said").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
               .where("n > 1").select(F.col("place").cast("int"), F.col("n").cast("float")).toArrow())
    again = context.broadcast((rare, *(counted.column(c).to_numpy() for c in ("place", "n"))))
    return texts.select("id", "said").mapInArrow(sample, "id long, bucket long")


def _alike(pairs: DataFrame, said: DataFrame, rare: np.ndarray, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts, by ``id, said``, are similar enough."""
    both = (pairs.select("a", "b").join(said, F.col("a") == F.col("id")).select("a", "b", F.col("said").alias("left_text"))
            .join(said, F.col("b") == F.col("id")).select("a", "b", "left_text", F.col("said").alias("right_text")))
    return weighted_similarity(both, rare).where(F.col("similarity") >= similarity).select("a", "b")


def _groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, group`` of all texts that the links ``a, b`` connect; the group is its smallest id."""
    edges = links.select(F.lit(0).cast("long").alias("graph_id"), F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(spark, edges).select(F.col("node").alias("id"), F.col("component").alias("group"))


def _crowd_pairs(buckets: DataFrame, groups: DataFrame, path: str) -> DataFrame:
    """Pairs ``a, b`` of each text with the first and the last one of its buckets, unless they are in one group already."""
    rows = _saved(buckets.join(groups, "id", "left").select("bucket", "id", F.coalesce("group", "id").alias("group")), join_path(path, "rows"))
    row = F.struct("id", "group")
    ends = _saved(rows.groupBy("bucket").agg(F.min(row).alias("first"), F.max(row).alias("last")).where("first.id < last.id"),
                  join_path(path, "ends"))
    other = F.explode(F.filter(F.array("first", "last"), lambda end: end["group"] != F.col("group")))
    return (rows.join(ends, "bucket").select("id", "group", other.alias("other"))
            .select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct())


def _first_of_group(rows: DataFrame, group: str, path: str) -> DataFrame:
    """``group, n, a, b``: each row's id ``b`` beside the smallest id ``a`` of its group of ``n``, unless they are the same.

    The smallest ids are summed up per task first and written, so that the
    join back is between two shuffled sides and a large group can be split.
    ``ratio`` is the smaller one's size to the larger one's.
    """
    first = _saved(rows.groupBy(group).agg(F.min(F.struct("id", "size")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), path)
    a = F.col("first.size")
    return (rows.join(first, group).where("id > first.id")
            .select(F.col(group).alias("group"), "n", F.col("first.id").alias("a"), F.col("id").alias("b"),
                    (F.least(a, "size") / F.greatest(a, "size")).alias("ratio")))


def duplicate_links(spark: SparkSession, documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a, b`` between near-duplicate documents that connect each group, verified by similarity."""
    folder = scratch_dir(spark, "near-duplicates")
    rare = rarity(*count_word_documents(documents, text))
    signed = _saved(sign_documents(documents, rare, key, text), join_path(folder, "signatures"))
    copies = _saved(_first_of_group(signed.select("id", "size", F.col("words").alias("group")), "group",
                                    join_path(folder, "first-copies")).select("a", "b"), join_path(folder, "copies"))
    texts = signed.join(copies.select(F.col("b").alias("id")), "id", "left_anti")
    # A crowd that shares a passage can fill a bucket; in finer ones texts meet those of their own size.
    scale = F.log("size") / float(np.log(SIZE_STEP))
    finer = F.explode(F.array(F.lit(0), F.floor(scale) * 2 + 1, F.floor(scale + 0.5) * 2 + 2))
    buckets = (texts.select("id", F.explode("buckets").alias("bucket"), "size")
               .select("id", "bucket", "size", finer.alias("step")).select("id", "size", F.xxhash64("bucket", "step").alias("group")))
    met = _saved(_first_of_group(buckets, "group", join_path(folder, "first-ids")), join_path(folder, "met"))
    # Only texts that met another one are read from here on.
    ids = met.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    said = _saved(documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("said")).join(ids, "id", "left_semi"),
                  join_path(folder, "texts"))
    # The similarity can't be more than the ratio of the sizes.
    pairs = _saved(met.where(F.col("ratio") >= similarity - _ROUNDING).select("a", "b").distinct(), join_path(folder, "pairs"))
    alike = _saved(_alike(pairs, said, rare, similarity), join_path(folder, "alike"))
    # Where a text is unlike the first of its bucket, it may still be like any other in it.
    others = met.where("n > 2")
    mixed = others.join(alike, ["a", "b"], "left_anti").select("group").distinct()
    crowd = others.join(mixed, "group", "left_semi").select(F.col("b").alias("id")).distinct()
    sampled = crowd_buckets(_saved(said.join(crowd, "id", "left_semi"), join_path(folder, "crowd")), rare)
    again = _crowd_pairs(sampled, _saved(_groups(spark, alike), join_path(folder, "groups")), join_path(folder, "crowd-buckets"))
    new = _saved(again.join(pairs, ["a", "b"], "left_anti"), join_path(folder, "crowd-pairs"))
    return _saved(copies.unionByName(alike).unionByName(_alike(new, said, rare, similarity)), join_path(folder, "links"))


def group_duplicates(spark: SparkSession, documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                     similarity: float = SIMILARITY) -> DataFrame:
    """``id, group`` of every document that has near duplicates; the group is its smallest id.

    ``key`` must be a whole number, unique and not null.  Texts without words,
    null ones among them, have no duplicates.
    """
    return _groups(spark, duplicate_links(spark, documents, key=key, text=text, similarity=similarity))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = group_duplicates(spark, documents, key=key, text=text, similarity=similarity)
    return documents.join(groups.select(F.col("id").alias(key)), key, "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to; most are alone in theirs."""
    documents = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("doc_id", "text")
    groups = group_duplicates(spark, documents).withColumnRenamed("id", "doc_id")
    return (documents.select("doc_id").join(groups, "doc_id", "left")
            .select("doc_id", F.coalesce("group", "doc_id").alias("group_id")))
