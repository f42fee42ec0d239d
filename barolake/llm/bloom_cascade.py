"""Exact set membership within a known universe, as a column expression (Larisch et al., S&P 2017).

The first Bloom filter stores the member keys. The second stores the first filter's false positives
from the universe, the third stores the members that are false positives of the second, and so on
until none remain. A key is a member if it matches an odd number of filters before the first miss.
This takes a few bits per member, regardless of key length or universe size.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.sources.scratch import passing_steps

# These settings give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 8
# Cap each filter at 16 MB.
MAX_WORDS = 2**21


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as an array literal. Each key maps to one 64-bit word."""

    words: Column
    n_words: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, capacity: int, seed: int) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized for ``capacity`` keys."""
        n_words = capacity // KEYS_PER_WORD + 1
        if n_words > MAX_WORDS:
            raise ValueError(
                f"a filter for {capacity} keys is too large; split the list"
            )
        word_index, mask = _word_index_and_mask(F.col("key"), n_words, seed)
        words_by_index = dict(keys.groupBy(word_index).agg(F.bit_or(mask)).collect())
        # Catalyst constant-folds this string into an array, avoiding one expression per word.
        words = ",".join(str(words_by_index.get(i, 0)) for i in range(n_words))
        return cls(F.split(F.lit(words), ",").cast("array<bigint>"), n_words, seed)

    def admits(self, key: Column) -> Column:
        """Test membership of ``key``, with occasional false positives but no false negatives."""
        word_index, mask = _word_index_and_mask(key, self.n_words, self.seed)
        return F.bitwise_not(self.words[word_index]).bitwiseAND(mask) == 0


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters that alternately store member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

        Both inputs need a non-null ``key`` column, which may contain duplicates. Only universe keys
        that match the first filter are shuffled. If the false positives exceed the second filter's
        maximum capacity, the first filter is enlarged and the universe is rescanned.
        """
        with passing_steps(members.sparkSession) as materialize:
            excluded = materialize(members.select("key").distinct())
            capacity = max(excluded.count(), KEYS_PER_WORD)
            while True:
                levels = [BloomFilter.of(excluded, capacity, seed=0)]
                candidates = universe.select("key").filter(
                    levels[0].admits(F.col("key"))
                )
                false_positives = materialize(
                    candidates.distinct().join(excluded, "key", "left_anti")
                )
                if (count := false_positives.count()) < MAX_WORDS * KEYS_PER_WORD:
                    break
                capacity *= 4
            while count:
                levels.append(BloomFilter.of(false_positives, count, seed=len(levels)))
                false_positives, excluded = (
                    materialize(excluded.filter(levels[-1].admits(F.col("key")))),
                    false_positives,
                )
                count = false_positives.count()
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership of ``key``. The result is exact only for keys in the universe."""
        is_member = F.when(F.lit(False), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.admits(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _word_index_and_mask(key: Column, n_words: int, seed: int) -> tuple[Column, Column]:
    """Return a key's word index in the filter and its bitmask within that word."""
    word_index = F.pmod(F.xxhash64(F.lit(2 * seed), key), F.lit(n_words)).cast("int")
    key_hash = F.xxhash64(F.lit(2 * seed + 1), key)
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
