"""A cuckoo filter (Fan et al., 2014): approximate set membership for hashes, with support for deletion."""

import random
from dataclasses import dataclass

import numpy as np

SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_INITIAL_LOAD = 0.8
_TAG_MULTIPLIER = 0x5BD1E995


@dataclass
class CuckooFilter:
    """Stores 64-bit hash keys as 16-bit tags in fixed-size buckets. Zero marks an empty slot.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    slots: np.ndarray

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``keys``, sized just large enough to fit them."""
        num_buckets = (
            1 << int(len(keys) / _INITIAL_LOAD / SLOTS_PER_BUCKET).bit_length()
        )
        while not (
            cuckoo_filter := cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).add(keys):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of ``slots.tobytes()``."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means definitely absent; True means probably present."""
        tags, buckets, alt_buckets = self._places(keys)
        return (
            (self.slots[buckets] == tags[:, None])
            | (self.slots[alt_buckets] == tags[:, None])
        ).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter is full, in which case it has lost a key and must be rebuilt."""
        rng = random.Random(0)
        for tag, bucket, alt_bucket in zip(
            *(column.tolist() for column in self._places(keys))
        ):
            if self._replace(alt_bucket, 0, tag):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._replace(bucket, 0, tag):
                    break
                slot = rng.randrange(SLOTS_PER_BUCKET)
                tag, self.slots[bucket, slot] = int(self.slots[bucket, slot]), tag
                bucket = self._other_bucket(bucket, tag)
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys. Each must have been inserted, or a colliding key's tag could be removed instead."""
        for tag, bucket, alt_bucket in zip(
            *(column.tolist() for column in self._places(keys))
        ):
            if not self._replace(bucket, tag, 0):
                self._replace(alt_bucket, tag, 0)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tags = np.maximum(keys >> 48 & 0xFFFF, 1)
        buckets = keys % len(self.slots)
        return tags, buckets, self._other_bucket(buckets, tags)

    def _other_bucket(
        self, bucket: np.ndarray | int, tag: np.ndarray | int
    ) -> np.ndarray | int:
        return (bucket ^ tag * _TAG_MULTIPLIER) % len(self.slots)

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self.slots[bucket].tolist()
        if old_tag in tags:
            self.slots[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags
