"""A Bloom filter in plain expressions, to keep the rows that cannot match a join out of its shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# 16 MB. With more than eight million keys the filter lets more rows through, but it never loses a match.
MAX_WORDS = 1 << 21
KEYS_PER_WORD = 4
BITS_PER_KEY = 4


def bloom_might_contain(keys: DataFrame, n_keys: int, *values: Column | str) -> Column:
    """True where the `values` equal a row of `keys`, null matching null, and for about 1% of all others.

    The values must have the types of the columns of `keys`. `n_keys` only sizes the filter and may be a guess.
    """
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word, bits = _place(xxhash64(*keys.columns), n_words)
    blank = keys.sparkSession.range(n_words, numPartitions=1).select("id", lit(0))
    words = (
        keys.select(word.alias("word"), bits.alias("bits")).union(blank).groupBy("word")
    )
    in_order = sort_array(collect_list(struct("word", "bits")))
    table = words.agg(bit_or("bits").alias("bits")).agg(in_order["bits"]).scalar()
    word, bits = _place(xxhash64(*values), n_words)
    return bitwise_not(get(table, word.cast("int"))).bitwiseAND(bits) == 0


def _place(hashed: Column, n_words: int) -> tuple[Column, Column]:
    """The word of the filter that a hash falls into, and the bits that it sets there."""
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(hashed, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    bits = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, shift) for shift in shifts)
    )
    return shiftrightunsigned(hashed, 6 * BITS_PER_KEY) % n_words, bits
