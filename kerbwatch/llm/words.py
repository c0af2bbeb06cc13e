"""Splitting and hashing many texts at once, inside a task and in bounded memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Tokens:
    """The tokens of ``texts`` texts in reading order.

    Token ``i`` belongs to text ``owners[i]`` and is spelt ``spellings[codes[i]]``, so work on a
    spelling is done once however often it occurs.
    """

    spellings: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Tokens":
        """The strings in one list per text, without the empty ones."""
        flat = lists.flatten()
        filled = pc.greater(pc.binary_length(flat), 0)
        coded = flat.filter(filled).dictionary_encode()
        owners = pc.list_parent_indices(lists).filter(filled)
        return cls(
            coded.dictionary, coded.indices.to_numpy(), owners.to_numpy(), len(lists)
        )

    def counts(self) -> np.ndarray:
        """The number of tokens of each text."""
        return np.bincount(self.owners, minlength=self.texts)

    def respelt(self, parts: pa.ListArray) -> "Tokens":
        """Each token replaced by the strings that ``parts`` lists for its spelling."""
        pieces = Tokens.of(parts)
        per_token = to_list_array(pieces.codes, pieces.counts()).take(self.codes)
        owners = self.owners[pc.list_parent_indices(per_token).to_numpy()]
        return Tokens(
            pieces.spellings, per_token.flatten().to_numpy(), owners, self.texts
        )


def split_words(texts: pa.Array) -> Tokens:
    """The runs of anything but ASCII white space."""
    return Tokens.of(pc.ascii_split_whitespace(texts))


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that hands ``function`` whole texts, about ``slice_bytes`` at a time.

    A null text arrives as an empty one.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            part = (
                np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy())
                // slice_bytes
            )
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for start, end in pairwise([*starts, len(batch)]):
                yield function(batch[start:end].fill_null("").cast(pa.string()))
            release_memory()

    return arrow_udf(apply, returns)


def release_memory() -> None:
    """Hand back what Arrow has freed, which a worker would otherwise hold through later jobs."""
    pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts[i]`` numbers from ``starts[i]``, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A struct array with these fields."""
    return pa.record_batch(fields).to_struct_array()


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray, minors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in ascending order, and how often each occurs. ``minor < minors``."""
    width = max(minors, 1)
    packed, counts = np.unique(
        major.astype(np.int64) * width + minor, return_counts=True
    )
    return *np.divmod(packed, width), counts


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    content = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, content), np.uint64, len(content))


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed by the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` consecutive hashes from each of ``starts``."""
    folded = np.full(len(starts), length, np.uint64)
    for step in range(length):
        folded = folded * np.uint64(0x9E3779B97F4A7C15) + hashes[step:][starts]
    return mix64(folded)


def ngram_starts(owners: np.ndarray, length: int) -> np.ndarray:
    """The positions from which ``length`` tokens belong to one text."""
    last = owners[length - 1 :]
    return np.flatnonzero(owners[: len(last)] == last)
