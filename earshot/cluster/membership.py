"""Bloom filter for pre-filtering rows by key without shuffling them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    getbit,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum bitmap size in 64-bit words (32 MB), regardless of the number of keys.
_MAX_WORDS = 1 << 22


def bloom_filter_predicate(df: DataFrame, keys_df: DataFrame) -> Column:
    """Build a null-safe predicate that is true for every row whose key is in `keys_df`.

    The keys are hashed into a bitmap that is sent to every task. The false positive rate is under
    2% for up to four million keys and about a third for a hundred million, so use the predicate
    only as a pre-filter before an exact match.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_idx = shiftrightunsigned(key_hash, 6)
    bit_idx = key_hash.bitwiseAND(63).cast("int")
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx)).alias(
        "bits"
    )
    masks = (
        align_key_types(keys_df, df)
        .groupBy((word_idx % _MAX_WORDS).alias("word"))
        .agg(mask)
        .toArrow()
    )
    if not len(masks):
        return lit(False)

    words = np.zeros(1 << (len(masks) - 1).bit_length(), np.int64)
    np.bitwise_or.at(
        words, masks["word"].to_numpy() % len(words), masks["bits"].to_numpy()
    )
    bitmap = df.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return getbit(get(bitmap, (word_idx % len(words)).cast("int")), bit_idx) == 1


def align_key_types(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Cast the key columns to their types in `df` so that equal values have equal hashes."""
    cast_cols = (
        keys_df[name].try_cast(df.schema[name].dataType).alias(name)
        for name in keys_df.columns
    )
    return keys_df.select(*cast_cols)
