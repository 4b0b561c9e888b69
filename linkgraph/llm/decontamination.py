"""Find and remove passages of test items in training documents.

The words of all test items form one generalised suffix automaton.  Each
document's words stream through it; at every word the automaton knows the
longest run of item words that ends there.  A run of ``window`` words (or a
whole item that is shorter) is an overlap, and all its words are hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.llm.words import find_words, text_chunks
from linkgraph.session import join_path, scratch_dir

# Characters of test items that one automaton may hold; so many take about 250 MB
# and 3 seconds in every Python worker.  More items are worked off in several
# passes over the documents, one automaton at a time.
MAX_ITEM_CHARS = 2_000_000

_RESULT = {"n_words": "long", "n_hit": "long", "item_ids": "array<string>",
           "spans": "array<struct<start:long,end:long>>"}


class ItemAutomaton:
    """Suffix automaton over several word sequences, with what each state tells of the items."""

    def __init__(self, items: list[tuple[int, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        # A state that holds the last `window` words: the items in which those words occur.
        self.found: list[set] = [set()]
        whole = []
        for item_id, words in items:
            last = 0
            path = []
            for word in words:
                last = self._extend(last, word)
                path.append(last)
            for state in path:
                self.found[state].add(item_id)
            if 0 < len(words) < window:
                whole.append((item_id, words))
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in reversed(order):
            self.found[self.link[state]] |= self.found[state]
        # Whole short items that end where a state's words end: (length, item), longest first.
        self.short: list[tuple] = [()] * len(self.link)
        for item_id, words in whole:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.short[state] += ((len(words), item_id),)
        self.window_state = [-1] * len(self.link)
        for state in order:
            up = self.link[state]
            self.short[state] = tuple(sorted(self.short[state] + self.short[up], key=lambda x: -x[0]))
            if self.length[state] >= window:
                self.window_state[state] = state if self.length[up] < window else self.window_state[up]
        self.shortest = min([window, *(len(words) for _, words in whole)])

    def _state(self, length: int, link: int, following: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.found.append(set())
        return len(self.length) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """Give the words that reach ``state`` through ``before`` a state of their own."""
        if self.length[state] == self.length[before] + 1:
            return state
        clone = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = clone
        while before != -1 and self.next[before].get(word) == state:
            self.next[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def scan(self, words: list[int], hit: np.ndarray) -> set:
        """Mark the words inside any overlap in ``hit``; return the ids of the items found."""
        items: set = set()
        seen: set[int] = set()
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            length += 1
            if length >= self.window:
                hit[at + 1 - self.window:at + 1] = True
                if (full := self.window_state[state]) not in seen:
                    seen.add(full)
                    items |= self.found[full]
            for size, item_id in self.short[state]:
                if size <= length:
                    hit[at + 1 - size:at + 1] = True
                    items.add(item_id)
        return items


def _numbered(items: list[tuple[int, str]]) -> tuple[np.ndarray, list[tuple[int, list[int]]]]:
    """The sorted vocabulary of the items, and each item as places in it."""
    words = [(item_id, find_words(data, offsets).hashes) for item_id, text in items
             for _, data, offsets in text_chunks(pa.array([text], pa.string()))]
    vocabulary = np.unique(np.concatenate([h for _, h in words])) if words else np.empty(0, np.uint64)
    return vocabulary, [(i, np.searchsorted(vocabulary, h).tolist()) for i, h in words]


def _scan_documents(texts: pa.Array, vocabulary: np.ndarray, automaton: ItemAutomaton) -> Iterator[tuple]:
    """Per document: word count, hit mask with byte ranges (None if nothing was found) and item ids."""
    need = automaton.shortest
    for _, data, offsets in text_chunks(texts):
        words = find_words(data, offsets)
        place = np.minimum(np.searchsorted(vocabulary, words.hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[place] == words.hashes if len(vocabulary) else np.zeros(len(place), bool)
        for d in range(len(offsets) - 1):
            low, high = words.bounds[d], words.bounds[d + 1]
            edges = np.flatnonzero(np.diff(known[low:high], prepend=False, append=False))
            runs = edges.reshape(-1, 2)
            runs = runs[runs[:, 1] - runs[:, 0] >= need]
            hit, items = np.zeros(high - low if len(runs) else 0, bool), set()
            for a, b in runs.tolist():
                items |= automaton.scan(place[low + a:low + b].tolist(), hit[a:b])
            if hit.any():
                yield high - low, (hit, words.starts[low:high] - offsets[d], words.ends[low:high] - offsets[d]), items
            else:
                yield high - low, None, items


def _merge(old: list[dict], hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[int, list[dict]]:
    """Count the hit words and give their byte spans, with spans of an earlier pass added."""
    for span in old:
        hit |= (starts >= span["start"]) & (ends <= span["end"])
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
    return int(hit.sum()), [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in runs.tolist()]


def _pass(documents: DataFrame, items: list, text: str, window: int) -> DataFrame:
    """One pass of the documents through the automaton of ``items``, each a text and the ids that have it."""
    shared = documents.sparkSession.sparkContext.broadcast(items)
    again = "spans" in documents.columns
    keep = [f for f in documents.schema if f.name not in _RESULT]
    added = T.DataType.fromDDL(", ".join(f"{name} {kind}" for name, kind in _RESULT.items()))
    schema = T.StructType([*keep, *added])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [ids for _, ids in shared.value]
        vocabulary, numbered = _numbered([(k, said) for k, (said, _) in enumerate(shared.value)])
        automaton = ItemAutomaton(numbered, window)
        for batch in batches:
            texts = batch.column(text)
            before = batch.select(list(_RESULT)).to_pylist() if again else None
            out = {name: [] for name in _RESULT}
            for row, (n_words, found, places) in enumerate(_scan_documents(texts, vocabulary, automaton)):
                old = before[row] if again else {"n_hit": 0, "item_ids": [], "spans": []}
                n_hit, spans = old["n_hit"], old["spans"]
                if found:
                    n_hit, spans = _merge(old["spans"], *found)
                out["n_words"].append(n_words)
                out["n_hit"].append(n_hit)
                out["item_ids"].append(sorted({*old["item_ids"], *(i for k in places for i in names[k])}))
                out["spans"].append(spans)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), span]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in keep), *(pa.array(v, t) for v, t in zip(out.values(), types))],
                names=[*(f.name for f in keep), *_RESULT])

    return documents.mapInArrow(scan, schema)


def find_overlaps(spark: SparkSession, documents: DataFrame, items: DataFrame, *, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10,
                  max_item_chars: int = MAX_ITEM_CHARS) -> DataFrame:
    """Add to each document where it overlaps test items.

    New columns (replacing any of the same name): ``n_words``; ``n_hit``, the
    words inside an overlap; ``item_ids``, the sorted ids of the items found;
    ``spans``, the byte ranges of the text's UTF-8 form that are hit.

    A null or empty text has no words.  Items without words match nothing;
    items with equal ids count once, and an item without an id still hits
    words.  Every document row comes back once, repeated rows included.
    """
    documents = documents.drop(*_RESULT)
    # Repeated texts are one item with several ids; null ids are left out of the lists.
    wanted = (items.where(F.col(item_text).isNotNull()).groupBy(F.col(item_text).alias("t"))
              .agg(F.collect_set(F.col(item_id).cast("string")).alias("ids")))
    total = wanted.agg(F.sum(F.length("t"))).first()[0] or 0
    passes = max(1, -(-total // max_item_chars))
    for k in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("t"), F.lit(passes)) == k)
        documents = _pass(documents, [tuple(r) for r in part.collect()], text, window)
        if k + 1 < passes:
            path = join_path(scratch_dir(spark, "overlaps"), f"pass-{k}")
            documents.write.parquet(path)
            documents = spark.read.parquet(path)
    return documents


def remove_overlaps(spark: SparkSession, documents: DataFrame, items: DataFrame, *, text: str = "text",
                    max_coverage: float = 0.5, **options) -> DataFrame:
    """Cut overlaps with test items out of the documents' texts.

    A document that loses more than ``max_coverage`` of its words is dropped
    whole.  Each cut leaves a line break, and neighbouring words stay apart.
    Other documents, those with null or empty texts included, come back as they are.
    """
    clashes = {name: f"{name}_of_input" for name in documents.columns if name in _RESULT}
    found = find_overlaps(spark, documents.withColumnsRenamed(clashes), items, text=text, **options)
    raw = F.encode(F.col(text), "UTF-8")
    # The parts between spans: each starts where the span before it ended.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.octet_length(text).cast("long")))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: F.decode(
        F.substring(raw, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")), "UTF-8"))
    return (found.where(F.col("n_hit") <= F.col("n_words") * max_coverage)
            .withColumn(text, F.when(F.col("n_hit") > 0, F.array_join(kept, "\n")).otherwise(F.col(text)))
            .select(*(F.col(clashes.get(name, name)).alias(name) for name in documents.columns)))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its overlap with the benchmark items in words and items."""
    documents = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("doc_id", "text")
    found = find_overlaps(spark, documents, spark.read.parquet(join_path(data_dir, "benchmark.parquet")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
