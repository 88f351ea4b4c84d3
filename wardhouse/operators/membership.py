"""Key membership tests against a large table without collecting its rows to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.bitmaps import bit_mask, block_index
from wardhouse.operators.frames import is_small, join_side, match

# Each bitmap page is one row holding _PAGE_WORDS 64-bit words.
_PAGE_SHIFT = 3
_PAGE_WORDS = 1 << _PAGE_SHIFT


def flag_membership(
    df: DataFrame, members: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether each row's key is in ``members``, a stored table with unique keys.

    Null keys are flagged false. Bigint ids are broadcast as a bitmap, where sequential ids take about two bits
    each, compared with a hundred bytes in a hash table. If even the bitmap is too large to broadcast, this falls
    back to a sort-merge join.
    """
    member_keys = members.select(key_col).dropna()
    if member_keys.dtypes != [(key_col, "bigint")]:
        return _flag_membership_by_join(df, join_side(member_keys), key_col, flag_col)
    page_index = F.shiftright(block_index(key_col), _PAGE_SHIFT)
    word_index = block_index(key_col).bitwiseAND(_PAGE_WORDS - 1).cast("int")
    words = (
        F.bit_or(F.when(word_index == index, bit_mask(key_col)).otherwise(0))
        for index in range(_PAGE_WORDS)
    )
    pages = member_keys.groupBy(page_index.alias("_page")).agg(
        F.array(*words).alias("_words")
    )
    if not is_small(pages, weight=_PAGE_WORDS):
        return _flag_membership_by_join(
            df, member_keys.hint("merge"), key_col, flag_col
        )
    joined = df.join(F.broadcast(pages), page_index == F.col("_page"), "left")
    is_bit_set = F.get("_words", word_index).bitwiseAND(bit_mask(key_col)) != 0
    return joined.withColumn(flag_col, is_bit_set.eqNullSafe(True)).drop(*pages.columns)


def _flag_membership_by_join(
    df: DataFrame, member_keys: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    return match(
        df, member_keys.withColumn(flag_col, F.lit(True)), [key_col], "left"
    ).fillna({flag_col: False})
