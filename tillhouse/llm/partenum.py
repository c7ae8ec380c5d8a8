"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets of about one size differ in a bounded number of shingles. The range of shingle hashes is
partitioned into groups, each group into three parts, and every two of a group's three parts give a
signature: a hash of the set's shingles in them. A difference spoils the two signatures that cover its
part, so it takes one difference to spoil some of a group's signatures and two to spoil them all. With
more groups than the differences can spoil, similar sets share a signature. None is ever missed.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import Lists, mix64
from tillhouse.llm.words import Words

_PARTS_PER_GROUP = 3
# Groups beyond those that the guarantee needs let a set do without its most common signatures.
_SURPLUS_FACTOR = 1.3


def build_shingle_sets(texts: pa.Array, width: int) -> Lists:
    """The sorted, distinct hashes of each text's runs of `width` words. A shorter text is one run."""
    words = Words.of(texts, lower=True)
    hashes, is_shingle = words.windows(width)
    is_shingle[words.bounds[:-1][words.counts > 0]] = True
    return Lists(hashes, words.bounds).where(is_shingle).distinct()


@dataclass(frozen=True)
class BandSignatures:
    """Some sets of a batch in one size band: `signatures[i, group, omitted part]` are those of set `sets[i]`.

    A signature is `filled` if it covers a shingle. A set differs from any partner in the band by at most
    its `distance`.
    """

    sets: np.ndarray
    signatures: np.ndarray
    filled: np.ndarray
    distance: np.ndarray

    def margin(self) -> np.ndarray:
        """How many more differences than `distance` it takes to spoil all filled signatures.

        Leaving one signature unspoilt saves at most one difference. So a set has no partner in the band
        if it shares fewer filled signatures than this with all other sets together.
        """
        in_group = self.filled.sum(axis=2)
        return (
            (in_group > 0).sum(axis=1)
            + (in_group == _PARTS_PER_GROUP).sum(axis=1)
            - self.distance
        )

    def rarest(self, frequencies: np.ndarray) -> np.ndarray:
        """Mark each set's signatures, from the rarest on, until `distance` differences cannot spoil them all.

        All sets use one order, so the first signature that two partners share is marked in both.
        """
        flat = frequencies.reshape(len(self.sets), -1)
        order = np.argsort(flat, axis=1, kind="stable")
        turns = np.argsort(order, axis=1).reshape(frequencies.shape)
        costs_one = (turns == turns.min(axis=2, keepdims=True)) | (
            turns == turns.max(axis=2, keepdims=True)
        )
        spent = np.take_along_axis(costs_one.reshape(flat.shape), order, axis=1).cumsum(
            axis=1
        )
        return turns <= (spent <= self.distance[:, None]).sum(axis=1)[:, None, None]


@dataclass(frozen=True)
class SignatureScheme:
    """Texts are similar if their sets of `width`-word shingles have a Jaccard index of at least `percent` / 100."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "the similarity must be 1 to 100 percent, and a shingle at least one word"
            )

    def are_similar(self, common, size, other_size):
        """For numbers, arrays or columns."""
        return 100 * common >= self.percent * (size + other_size - common)

    def spare(self, size, private):
        """Two sets cannot be similar unless this adds up to 0 or more; `private` shingles are in no other set."""
        return (100 - self.percent) * size - (100 + self.percent) * private

    def sign(self, sets: Lists) -> list[BandSignatures]:
        """Bands end at powers of two. A pair meets in the band of its smaller set, which the larger one visits."""
        sizes, bands = sets.sizes, []
        for power in range(int(sizes.max(initial=0)).bit_length() + 1):
            top = 1 << power
            members = np.flatnonzero(
                (sizes > top // 2) & (sizes * self.percent <= 100 * top)
            )
            if len(members):
                bands.append(self._sign_band(members, sets.take(members), top))
        return bands

    def _distance(self, sizes, top: int):
        largest_partner = np.where(sizes > top, top, sizes * 100 // self.percent)
        return (sizes + largest_partner) * (100 - self.percent) // (100 + self.percent)

    def _sign_band(self, members: np.ndarray, sets: Lists, top: int) -> BandSignatures:
        parts = _PARTS_PER_GROUP * ceil(
            _SURPLUS_FACTOR * (self._distance(top, top) + 1) / 2
        )
        cells = sets.owners * parts + (
            (sets.values >> np.uint64(33)).astype(np.int64) * parts >> 31
        )
        contents = np.zeros(len(members) * parts, np.uint64)
        np.add.at(contents, cells, sets.values)
        contents = contents.reshape(len(members), -1, _PARTS_PER_GROUP)
        covered = contents.sum(axis=2, keepdims=True) - contents
        places = mix64(
            mix64(np.array([top])) + np.arange(parts, dtype=np.uint64)
        ).reshape(-1, _PARTS_PER_GROUP)
        return BandSignatures(
            members,
            mix64(covered + places),
            covered != 0,
            self._distance(sets.sizes, top),
        )
