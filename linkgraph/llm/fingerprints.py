"""Fingerprint texts with prefix polynomial hashes.

One pass over a text gives the hash of each of its prefixes.  From two such
arrays any span of one text can be compared with any span of another in
constant time, and a binary search finds how far two texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Two primes below 2**31 and a base for each: together about 62 bits, and all
# products of two residues fit into 64 bits.
_MODULI = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_220_703_125))
_BLOCK = 1 << 16


def _powers(base: int, modulus: int) -> np.ndarray:
    """base**0 to base**_BLOCK, by doubling."""
    out = np.ones(1, np.uint64)
    step = base % modulus
    while len(out) <= _BLOCK:
        out = np.concatenate([out, out * np.uint64(step) % np.uint64(modulus)])
        step = step * step % modulus
    return out[:_BLOCK + 1]


_POWERS = [_powers(base, modulus) for modulus, base in _MODULI]


class PrefixHashes:
    """Hashes of all prefixes of a text, in code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.size = len(points)
        self.prefixes = []
        for (modulus, base), powers in zip(_MODULI, _POWERS):
            # The prefix of i characters has the hash sum(point[j] * base**j for j < i).
            prefix = np.zeros(self.size + 1, np.uint32)
            total, shift = 0, 1
            for at in range(0, self.size, _BLOCK):
                part = points[at:at + _BLOCK].astype(np.uint64) + np.uint64(1)
                sums = np.cumsum(part * powers[:len(part)] % np.uint64(modulus)) % np.uint64(modulus)
                prefix[at + 1:at + 1 + len(part)] = (sums * np.uint64(shift) + np.uint64(total)) % np.uint64(modulus)
                total = int(prefix[at + len(part)])
                shift = shift * int(powers[_BLOCK]) % modulus
            self.prefixes.append(prefix)

    def digest(self) -> str:
        """Length and hash of the whole text, in hex: equal for equal texts."""
        return f"{self.size:x}-" + "".join(f"{int(p[-1]):08x}" for p in self.prefixes)

    def same_span(self, at: int, other: PrefixHashes, other_at: int, length: int) -> bool:
        """Whether ``length`` characters from ``at`` here equal those from ``other_at`` there."""
        low, high = sorted((at, other_at))
        for (modulus, base), a, b in zip(_MODULI, self.prefixes, other.prefixes):
            here = int(a[at + length]) - int(a[at])
            there = int(b[other_at + length]) - int(b[other_at])
            if low != high:
                lift = pow(base, high - low, modulus)
                here, there = (here * lift, there) if at == low else (here, there * lift)
            if (here - there) % modulus:
                return False
        return True

    def common_extension(self, other: PrefixHashes, at: int = 0, other_at: int = 0) -> int:
        """How many characters agree from ``at`` here and ``other_at`` there onwards."""
        low, high = 0, min(self.size - at, other.size - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same_span(at, other, other_at, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def common_ending(self, other: PrefixHashes, most: int) -> int:
        """How many characters agree from the end backwards, ``most`` at the most."""
        low, high = 0, most
        while low < high:
            middle = (low + high + 1) // 2
            if self.same_span(self.size - middle, other, other.size - middle, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def likeness(self, other: PrefixHashes) -> float:
        """Share of the longer text that the common beginning and ending cover: 1 only for equal texts."""
        if not (self.size or other.size):
            return 1.0
        start = self.common_extension(other)
        end = self.common_ending(other, min(self.size, other.size) - start)
        return (start + end) / max(self.size, other.size)


def fingerprint_texts(documents: DataFrame, texts: dict[str, str],
                      likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by fingerprints and likenesses.

    ``texts`` maps each new fingerprint column to its text column, and
    ``likeness`` each new likeness column (0 to 1) to the two text columns it
    compares.  Null counts as an empty text; two empty texts have likeness 1.
    All other columns and all rows, repeated ones included, stay as they are;
    a new column replaces one of the same name.
    """
    likeness = likeness or {}
    used = list(dict.fromkeys([*texts.values(), *(c for pair in likeness.values() for c in pair)]))
    keep = [f for f in documents.schema if f.name not in {*used, *texts, *likeness}]
    schema = T.StructType([*keep, *(T.StructField(n, T.StringType()) for n in texts),
                           *(T.StructField(n, T.DoubleType()) for n in likeness)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in used}
            prints = {name: [] for name in texts}
            likes = {name: [] for name in likeness}
            for row in range(batch.num_rows):
                hashes = {name: PrefixHashes(column[row].as_py() or "") for name, column in columns.items()}
                for name, source in texts.items():
                    prints[name].append(hashes[source].digest())
                for name, (left, right) in likeness.items():
                    likes[name].append(hashes[left].likeness(hashes[right]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in keep), *(pa.array(v, pa.string()) for v in prints.values()),
                 *(pa.array(v, pa.float64()) for v in likes.values())], names=schema.names)

    return documents.mapInArrow(run, schema)
