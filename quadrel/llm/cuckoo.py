"""A digest index shard: sorted keys with a cuckoo filter (Fan et al., 2014) to prefilter lookups."""

from dataclasses import dataclass

import numpy as np

from quadrel.llm.arrays import splitmix64_finalize

SLOTS = 4
MAX_KICKS = 128


@dataclass
class CuckooFilter:
    """Approximate membership filter that stores a 16-bit fingerprint (tag) of each key in one of two buckets.

    Zero marks an empty slot. The number of buckets must be a power of two.
    """

    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, n_buckets: int) -> "CuckooFilter":
        """Build a filter from distinct keys, doubling `n_buckets` until they all fit."""
        while True:
            cuckoo_filter = cls(np.zeros((n_buckets, SLOTS), np.uint16))
            if cuckoo_filter.insert(keys):
                return cuckoo_filter
            n_buckets *= 2

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with no false negatives and a false positive rate of about 1 in 10,000."""
        buckets, tags = self._locate(keys)
        slots = np.hstack([self.table[buckets], self.table[self._other(buckets, tags)]])
        return (slots == tags[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys, evicting tags from full buckets to their alternate buckets.

        Returns False on overflow, in which case a tag has been lost and the filter must be rebuilt.
        """
        if np.count_nonzero(self.table) + len(keys) > self.table.size:
            return False
        buckets, tags = self._locate(keys)
        rng = np.random.default_rng(len(keys))
        for _ in range(MAX_KICKS):
            if not len(tags):
                break
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            is_empty = self.table[unique_buckets] == 0
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(SLOTS, size=len(first_idx)),
            )
            tags[first_idx], self.table[unique_buckets, slots] = (
                self.table[unique_buckets, slots],
                tags[first_idx],
            )
            buckets = self._other(buckets, tags)[tags != 0]
            tags = tags[tags != 0]
        return not len(tags)

    def delete(self, keys: np.ndarray) -> None:
        """Remove one tag per key. Only delete inserted keys, or a collision could remove another key's tag."""
        buckets, tags = self._locate(keys)
        for _ in range(2):
            for slot in range(SLOTS):
                match_idx = np.flatnonzero(self.table[buckets, slot] == tags)
                delete_idx = match_idx[
                    np.unique(buckets[match_idx], return_index=True)[1]
                ]
                self.table[buckets[delete_idx], slot] = 0
                buckets = np.delete(buckets, delete_idx)
                tags = np.delete(tags, delete_idx)
            buckets = self._other(buckets, tags)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64_finalize(keys)
        return (hashes % len(self.table)).astype(np.int64), np.maximum(
            hashes >> 48, 1
        ).astype(np.uint16)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ (splitmix64_finalize(tags) % len(self.table)).astype(np.int64)


@dataclass
class LiveDigests:
    """Reference-counted digests: sorted `keys`, the live row count of each (`copies`) and a filter over the keys."""

    filter: CuckooFilter
    keys: np.ndarray
    copies: np.ndarray

    def change(self, digests: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        """Apply row count `deltas` to the given sorted, distinct digests. Negative deltas remove rows.

        Returns a mask of the digests that existed before the update. Only filter hits are looked up in `keys`.
        """
        positions = np.zeros(len(digests), np.int64)
        exists = self.filter.contains(digests)
        positions[exists] = np.minimum(
            np.searchsorted(self.keys, digests[exists]), len(self.keys) - 1
        )
        exists[exists] = self.keys[positions[exists]] == digests[exists]
        self.copies[positions[exists]] += deltas[exists]

        is_deleted = self.copies <= 0
        is_new = ~exists & (deltas > 0)
        self.filter.delete(self.keys[is_deleted])
        positions = np.searchsorted(self.keys[~is_deleted], digests[is_new])
        self.keys = np.insert(self.keys[~is_deleted], positions, digests[is_new])
        self.copies = np.insert(self.copies[~is_deleted], positions, deltas[is_new])
        if not self.filter.insert(digests[is_new]):
            self.filter = CuckooFilter.of(self.keys, 2 * len(self.filter.table))
        return exists
