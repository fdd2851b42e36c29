"""Bloom filter pre-filtering to keep unmatched rows out of a join's shuffle.

When a table is too large to broadcast, Spark shuffles every row of the other side, even if few of them
match. A Bloom filter of its keys is still small enough to broadcast and excludes most unmatched rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltatlas.storage.scratch import materialize

# Each key sets a few bits in one 64-bit word, giving a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4
# Caps the broadcast size. Past the cap false positives increase, at worst shuffling as much as a plain join.
_MOST_WORDS = 2**20


def split_by_candidate_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the materialized ``lookup_df`` and rows whose key is not.

    The candidates still need an exact join. As in grouping, nulls compare equal and rows with the same key stay together.
    """
    # Cast to a common type, because equal numbers of different types hash differently.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.xxhash64(*[F.col(key.name).cast(key.dataType) for key in key_schema])
    word_index = F.pmod(
        F.shiftright("_key_hash", 6 * _BITS_PER_KEY),
        min(lookup_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS),
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_key_hash >> {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )

    bloom_filter = (
        lookup_df.select(key_hash.alias("_key_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = df.withColumn("_key_hash", key_hash).join(
        F.broadcast(materialize(bloom_filter)), word_index == F.col("_word"), "left"
    )
    is_candidate = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    temp_columns = ("_key_hash", "_word", "_bits")
    return joined.filter(is_candidate).drop(*temp_columns), joined.filter(
        ~is_candidate
    ).drop(*temp_columns)
