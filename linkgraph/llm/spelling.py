"""Group spelling variants: words that differ from a far more frequent one by a single letter.

Words are arranged in a trie by how many letters of each group they have, one
level per group.  One inserted letter is a surplus of one somewhere, one deleted
letter a deficit, and one replaced letter at most one of each.  A search goes
down the trie depth first and spends that budget; the words at its leaves are
compared letter by letter.  The upper levels deal words out to tasks: each word
is sent to every branch that its neighbours can be in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import join_path, saved

# Letters of the alphabets that a single byte per letter can hold.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
# A word is a variant of a near one that occurs at least so many times as often.
TIMES = 5

# Letters belong to the same group if their codes are equal in the last five bits:
# each of a-z with one or two that have accents.  The levels begin with the
# letters that differ most in number between words; the others follow in order.
_FIRST = [ord(letter) % 32 for letter in "enitahrsoudlc"]
LEVELS = np.array([*_FIRST, *(k for k in range(32) if k not in _FIRST)])
GROUPS = len(LEVELS)
# The upper levels are as many as keep each branch within so many words.
BRANCH_WORDS = 20_000
# Steps that one search takes side by side, and letters that are compared at once.
_BLOCK = 1 << 17
_FLUSH = 1 << 20


def count_words(documents: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts, with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                # Lower-casing bytes changes A-Z alone.
                totals.update(LETTERS.findall((value.as_py() or "").encode().lower().decode()))
                if len(totals) > _FLUSH:
                    yield flush(totals)
                    totals.clear()
        yield flush(totals)

    def flush(totals: Counter[str]) -> pa.RecordBatch:
        long = [(w, n) for w, n in totals.items() if len(w) >= min_letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())],
                                          names=["word", "n"])

    return documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words as single bytes, and where each word begins and the last one ends."""
    joined = "".join(words.to_pylist()).encode("latin-1")
    sizes = pa.compute.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def group_counts(letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many letters of each group each word has, modulo 256, in the order of the levels."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    flat = np.bincount(owner * GROUPS + letters % GROUPS, minlength=(len(bounds) - 1) * GROUPS)
    return (flat.reshape(-1, GROUPS)[:, LEVELS] & 255).astype(np.uint8)


class CountTrie:
    """Words in the order of their letter-group counts; each level lists its nodes as ``parent * 256 + count``."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1]) if len(counts) else np.empty(0, np.int64)
        node = np.zeros(len(counts), np.int64)
        self.levels = []
        for count in counts[self.order].T:
            keys, node = np.unique(node * 256 + count, return_inverse=True)
            self.levels.append(keys)
        self.leaves = np.searchsorted(node, np.arange(len(self.levels[-1]) + 1))

    def search(self, asked: np.ndarray, surplus: np.ndarray, deficit: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs (row of ``asked``, word) whose counts differ by no more than each row's budget.

        ``surplus`` and ``deficit`` tell whether a count may still be one
        larger and one smaller.  Branches wait on a stack in blocks of bounded size.
        """
        rows = np.arange(len(asked))
        stack = [(0, rows[k:k + _BLOCK], np.zeros(len(rows[k:k + _BLOCK]), np.int64), surplus[k:k + _BLOCK], deficit[k:k + _BLOCK])
                 for k in range(0, len(rows), _BLOCK)]
        while stack:
            level, row, node, more, less = stack.pop()
            if level == len(self.levels):
                yield from self._words(row, node)
                continue
            keys, found = self.levels[level], []
            for step, free in ((0, slice(None)), (1, more), (-1, less)):
                row_, node_, more_, less_ = row[free], node[free], more[free], less[free]
                wanted = node_ * 256 + (asked[row_, level].astype(np.int64) + step & 255)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[at] == wanted
                found.append((row_[hit], at[hit], more_[hit] & (step != 1), less_[hit] & (step != -1)))
            columns = [np.concatenate(part) for part in zip(*found)]
            stack += [(level + 1, *(c[k:k + _BLOCK] for c in columns)) for k in range(0, len(columns[0]), _BLOCK)]

    def _words(self, row: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each row beside all words of its leaf."""
        begin, size = self.leaves[leaf], self.leaves[leaf + 1] - self.leaves[leaf]
        totals = np.cumsum(size)
        first = 0
        while first < len(row):
            last = max(first + 1, int(np.searchsorted(totals, (totals[first - 1] if first else 0) + _BLOCK, "right")))
            part = size[first:last]
            nth = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
            yield np.repeat(row[first:last], part), self.order[np.repeat(begin[first:last], part) + nth]
            first = last


def differ_by_one(letters: np.ndarray, bounds: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` differ by exactly one inserted, deleted or replaced letter.

    They do if their common beginning and ending together lack one letter of the longer word.
    """
    out = np.zeros(len(a), bool)
    size = np.diff(bounds)
    close = np.flatnonzero((np.abs(size[a] - size[b]) <= 1) & (a != b))
    totals = np.cumsum(np.minimum(size[a[close]], size[b[close]]))
    first = 0
    while first < len(close):
        last = max(first + 1, int(np.searchsorted(totals, (totals[first - 1] if first else 0) + 8 * _BLOCK, "right")))
        pair = close[first:last]
        x, y = a[pair], b[pair]
        short = np.minimum(size[x], size[y])
        head = np.cumsum(short) - short
        nth = np.arange(short.sum()) - np.repeat(head, short)
        missing = np.repeat(short, short)
        common = np.zeros(len(pair), np.int64)
        for start_x, start_y, place in ((bounds[x], bounds[y], nth), (bounds[x + 1] - short, bounds[y + 1] - short, missing - 1 - nth)):
            same = letters[np.repeat(start_x, short) + nth] == letters[np.repeat(start_y, short) + nth]
            common += np.minimum.reduceat(np.where(same, missing, place), head)
        out[pair] = common >= np.maximum(size[x], size[y]) - 1
        first = last
    return out


def _branch(counts: np.ndarray) -> np.ndarray:
    """A name for the branch that the first counts of each word lead to."""
    name = np.zeros(len(counts), np.int64)
    for count in counts.T:
        name = name * 1_000_003 + count
    return name


def _upper_levels(words: DataFrame, limit: int) -> int:
    """The fewest upper levels of the trie whose branches hold at most ``limit`` words each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = group_counts(*_letters(batch.column(0)))
            for level in range(1, GROUPS):
                names, n = np.unique(_branch(counts[:, :level]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), level)), pa.array(names), pa.array(n)],
                                                 names=["level", "branch", "n"])

    sizes = (words.select("word").mapInArrow(count, "level long, branch long, n long").groupBy("level", "branch")
             .agg(F.sum("n").alias("n")).groupBy("level").agg(F.max("n").alias("n")).collect())
    return min((r["level"] for r in sizes if r["n"] <= limit), default=GROUPS - 1)


def near_words(words: DataFrame, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """Per word that has near ones: ``word, n_near, near_n, near``, the last two for the most frequent of them.

    ``words`` holds ``word, n``, each word once, and is read twice, so pass a
    written table.  Among equally frequent near words the first in code-point
    order counts.
    """
    upper = _upper_levels(words, branch_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each word to its own branch and to all where its neighbours can be."""
        steps = [(None, None), *((k, None) for k in range(upper)), *((None, k) for k in range(upper)),
                 *((i, j) for i in range(upper) for j in range(upper) if i != j)]
        for batch in batches:
            counts = group_counts(*_letters(batch.column(0)))[:, :upper]
            for more, less in steps:
                moved = counts.copy()
                if more is not None:
                    moved[:, more] += 1
                if less is not None:
                    moved[:, less] -= 1
                rows = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_branch(moved)), *batch.columns, pa.array(np.full(rows, more is None)), pa.array(np.full(rows, less is None))],
                    names=["branch", "word", "n", "surplus", "deficit"])

    def search(table: pa.Table) -> pa.Table:
        words = table.column("word").combine_chunks()
        n, surplus, deficit = (table.column(c).to_numpy() for c in ("n", "surplus", "deficit"))
        home = np.flatnonzero(surplus & deficit)
        letters, bounds = _letters(words)
        counts = group_counts(letters, bounds)[:, upper:]
        rows, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for row, at in CountTrie(counts[home]).search(counts, surplus, deficit) if len(home) else ():
            hit = differ_by_one(letters, bounds, row, home[at])
            rows.append(row[hit])
            others.append(at[hit])
        row, at = np.concatenate(rows), np.concatenate(others)
        # The branch's own words from frequent to rare, then by code points.
        own = np.array(words.take(pa.array(home)).to_pylist(), object)
        order = sorted(range(len(own)), key=lambda k: (-n[home[k]], own[k]))
        rank = np.argsort(np.array(order, np.int64))
        first = np.full(len(n), len(own))
        np.minimum.at(first, row, rank[at])
        some = np.flatnonzero(first < len(own))
        best = home[np.array(order, np.int64)[first[some]]]
        return pa.table({"word": words.take(pa.array(some)), "n_near": np.bincount(row, minlength=len(n))[some],
                         "near_n": n[best], "near": words.take(pa.array(best))})

    found = (words.select("word", "n").mapInArrow(deal, "branch long, word string, n long, surplus boolean, deficit boolean")
             .groupBy("branch").applyInArrow(search, "word string, n_near long, near_n long, near string"))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", (-F.col("first.less")).alias("near_n"), "first.near"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that is reached from each through forms.

    Each step doubles the distance, and a form occurs several times as often as
    its variants, so a few steps suffice for any corpus.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of six or more letters that occurs five times or more.

    ``form`` is the most frequent word that is one letter away, if it occurs at
    least five times as often, and ``root`` where forms lead in the end (the word
    itself without one).  Null and empty texts have no words; only the column
    ``text`` is read, and an empty table gives no rows.
    """
    words = saved(count_words(documents, text).where(F.col("n") >= MIN_COUNT), "spelling-words")
    near = saved(near_words(words), "near-words")
    joined = words.join(near, "word", "left").withColumn("variant", F.coalesce(F.col("near_n") >= TIMES * F.col("n"), F.lit(False)))
    forms = saved(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(F.col("variant"), F.col("near")).alias("form"),
                                F.when(F.col("variant"), F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = follow_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
