"""A Bloom filter of bounded size, in native expressions, to keep rows out of a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# At most this many 64-bit words are broadcast, however many keys there are.
_WORDS = 1 << 20
# Where in a key's hash the numbers of its four bits lie.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class BloomFilter:
    """Splits rows into those that surely lack one of a column's keys and those that may have one.

    Few rows pass wrongly up to some 8 million keys. Beyond that more do, and in the end all. The
    exact join that follows then has more to shuffle, and the same result.
    """

    def __init__(self, keys: DataFrame, column: str) -> None:
        word, bits = _word_index_and_mask(col(column))
        words = keys.groupBy(word.alias("word")).agg(bit_or(bits).alias("bits"))
        self._words = broadcast(words)

    def maybe_listed(self, rows: DataFrame, key: Column) -> DataFrame:
        return rows.join(self._words, self._passes(key), "left_semi")

    def surely_unlisted(self, rows: DataFrame, key: Column) -> DataFrame:
        return rows.join(self._words, self._passes(key), "left_anti")

    def _passes(self, key: Column) -> Column:
        word, bits = _word_index_and_mask(key)
        return (self._words["word"] == word) & (
            self._words["bits"].bitwiseAND(bits) == bits
        )


def bloom_join(rows: DataFrame, few: DataFrame, column: str) -> DataFrame:
    """An inner join in which most of `rows` have no partner. `few` is read twice."""
    return BloomFilter(few, column).maybe_listed(rows, col(column)).join(few, column)


def _word_index_and_mask(key: Column) -> tuple[Column, Column]:
    hashed = xxhash64(key)
    one = lit(1).cast("long")
    numbers = (
        shiftright(hashed, field).bitwiseAND(63).cast("int")
        for field in _HASH_BIT_OFFSETS
    )
    bits = (call_function("shiftleft", one, number) for number in numbers)
    return pmod(hashed, _WORDS), reduce(lambda some, bit: some.bitwiseOR(bit), bits)
