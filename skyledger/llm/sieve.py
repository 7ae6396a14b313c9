"""Prefilter the input of a highly selective join with a single-hash Bloom filter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

# Caps the bitmap at 32 MiB. Having more values than bits only raises the false positive rate.
MAX_BITS = 2**28

_BITS_PER_VALUE = 64
_PAGE_BITS = 2**15


def might_contain(keys_df: DataFrame, key_col: str) -> Column:
    """Test `key_col` for membership in a materialized `keys_df`. False positives are possible."""
    num_pages = min(
        keys_df.count() * _BITS_PER_VALUE // _PAGE_BITS + 1, MAX_BITS // _PAGE_BITS
    )
    bit = F.pmod(F.xxhash64(key_col), F.lit(num_pages * _PAGE_BITS))
    pages = keys_df.groupBy(F.floor(bit / _PAGE_BITS)).agg(
        F.bitmap_construct_agg(bit % _PAGE_BITS)
    )
    bitmap = np.zeros((num_pages, _PAGE_BITS // 8), np.uint8)
    for page, content in pages.collect():
        bitmap[page] = np.frombuffer(content, np.uint8)
    words = bitmap.view("<i8").ravel()
    bitmap_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    # A scalar subquery ships the bitmap with the tasks and keeps it out of the query plan string.
    word = F.get(
        keys_df.sparkSession.createDataFrame(bitmap_table).scalar(),
        (bit / 64).cast("int"),
    )
    return F.bit_get(word, (bit % 64).cast("int")) == 1


def split_by_membership(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that can't match `keys_df` (unshuffled) and materialized candidates."""
    may_match = might_contain(keys_df, key_col)
    return df.filter(~may_match), materialize(df.filter(may_match))
