"""Pack token sequences into as few training sequences of a fixed length as possible.

The plan is made from the histogram of piece lengths: best-fit decreasing
places all pieces of one length at once, over groups of sequences with equal
room, so its work depends on the sequence length and not on the corpus.  Pieces
then take the planned places by their rank among those of their length.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.llm.sharding import number_in_shards
from linkgraph.llm.token_counts import PATTERN, RANK_FILE
from linkgraph.session import join_path, saved

SEQUENCE_TOKENS = 2048
# Marks that the vocabulary keeps whole wherever a text has them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END = 0


class Run(NamedTuple):
    """Places of consecutive ranks of one length: ``per`` pieces side by side in each sequence from ``sequence`` on."""

    length: int
    rank: int
    per: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Best-fit decreasing over how many pieces there are of each length from 1 to ``capacity``.

    Each piece goes where the least room is left that holds it, longest pieces
    first.  The result is in the order of falling length and rising rank.
    """
    runs: list[Run] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: first sequence, number of sequences
    some = 0  # bit k is set if sequences with k free tokens exist
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            fitting = some >> length
            if fitting:
                free = length + (fitting & -fitting).bit_length() - 1
            else:
                free, needed = capacity, -(-left // (capacity // length))
                room[free].append((opened, needed))
                opened += needed
            first, sequences = room[free].pop()
            per = min(free // length, left)
            used = min(sequences, left // per)
            runs.append(Run(length, rank, per, first, capacity - free))
            rank, left = rank + used * per, left - used * per
            if used < sequences:
                room[free].append((first + used, sequences - used))
            if free > per * length:
                room[free - per * length].append((first, used))
                some |= 1 << free - per * length
            some = some | 1 << free if room[free] else some & ~(1 << free)
    return runs


def token_pieces(documents: DataFrame, rank_file: str, *, key: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``key, piece, start, length, ids``: each text's tokens and an end, cut into pieces of ``capacity``.

    Only the first piece of a text can be shorter.  ``start`` counts the tokens
    before the piece; ``ids`` are little-endian 32-bit numbers.  Null and empty
    texts consist of an end alone.
    """
    with open(rank_file, "rb") as lines:
        shared = documents.sparkSession.sparkContext.broadcast(lines.read())
    schema = T.StructType([T.StructField(key, documents.schema[key].dataType)]).add("piece", "integer").add(
        "start", "long").add("length", "long").add("ids", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        for batch in batches:
            owners, pieces, starts, lengths, ids = [], [], [], [], []
            for owner, value in enumerate(batch.column(1)):
                tokens = np.array([*encoding.encode(value.as_py() or "", allowed_special="all"), END], "<u4")
                cuts = range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)
                for piece, (start, end) in enumerate(zip([0, *cuts], cuts)):
                    owners.append(owner)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], names=schema.names)

    return documents.select(key, text).mapInArrow(encode, schema)


def pack_pieces(pieces: DataFrame, order: list[str], *, length: str = "length",
                capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add the ``sequence_id`` and ``offset`` that each piece gets; columns of these names are replaced.

    Sequences are filled from offset 0 without gaps.  ``order`` names columns
    that tell pieces apart.  ``pieces`` is read twice, so pass a written table.
    Pieces whose length is null or not from 1 to ``capacity`` get no place.
    """
    fits = F.col(length).between(1, capacity)
    # At most one row per possible length reaches the driver.
    counts = {r[0]: r[1] for r in pieces.where(fits).groupBy(F.col(length).cast("long")).count().collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, len(Run._fields))
    shared = pieces.sparkSession.sparkContext.broadcast(runs)
    known = pieces.drop("sequence_id", "offset").withColumn("_length", F.when(fits, F.col(length)).otherwise(0).cast("long"))
    ranked = number_in_shards(known, order, "_length", "_rank")
    keep = [f for f in ranked.schema if f.name not in ("_length", "_rank")]
    schema = T.StructType([*keep]).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, per, sequences, offsets = shared.value.T
        begins = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            size, rank = (batch.column(name).to_numpy() for name in ("_length", "_rank"))
            none = size == 0
            # Halve the runs of each piece's length until the last one that begins at or before its rank is left.
            low, high = begins[size], begins[size + 1]
            while (high - low > 1).any():
                middle = (low + high) // 2
                later = (high - low > 1) & (ranks[np.minimum(middle, len(ranks) - 1)] > rank)
                low, high = np.where(later | (high - low <= 1), low, middle), np.where(later, middle, high)
            if len(ranks):
                low = np.minimum(low, len(ranks) - 1)
                nth = rank - ranks[low]
                sequence, offset = sequences[low] + nth // per[low], offsets[low] + nth % per[low] * size
            else:
                sequence = offset = rank
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in keep), pa.array(sequence, mask=none), pa.array(offset, mask=none)],
                names=schema.names)

    return ranked.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("doc_id", "text")
    pieces = token_pieces(documents, os.path.join(folder, RANK_FILE)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(saved(pieces, "token-pieces"), ["doc_id", "piece", "ids_crc32"])
