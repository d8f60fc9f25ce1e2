"""Positional deletes: identify rows by file and row index, so they can be excluded without shuffling the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE, ROW = PLACE = ("_file", "_row")

_BLOCK, _MASK = "_block", "_mask"
_WORDS_PER_BLOCK = 8


def places() -> list[Column]:
    """Return the row position columns (``PLACE``) of a Parquet scan. They distinguish even exact duplicate rows."""
    return [
        F.xxhash64("_metadata.file_path").alias(FILE),
        F.col("_metadata.row_index").alias(ROW),
    ]


def build_bitmasks(df: DataFrame) -> DataFrame:
    """Encode the row positions in ``df`` as one fixed-width bitmask per non-empty block of 512 positions."""
    block, word, bit = _get_bit_position()
    words = (
        F.bit_or(F.when(word == n, bit).otherwise(0)) for n in range(_WORDS_PER_BLOCK)
    )
    return df.groupBy(FILE, block.alias(_BLOCK)).agg(F.array(*words).alias(_MASK))


def exclude_masked_rows(df: DataFrame, masks_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose position bit is not set in ``masks_df``."""
    block, word, bit = _get_bit_position()
    joined_df = df.withColumn(_BLOCK, block).join(masks_df, [FILE, _BLOCK], "left")
    return joined_df.filter(
        F.zeroifnull(F.get(_MASK, word)).bitwiseAND(bit) == 0
    ).select(df.columns)


def _get_bit_position() -> tuple[Column, Column, Column]:
    """Return a row's block index, its 64-bit word index within the block, and its single-bit mask within the word."""
    return (
        F.expr(f"{ROW} div {64 * _WORDS_PER_BLOCK}"),
        F.expr(f"int(({ROW} div 64) % {_WORDS_PER_BLOCK})"),
        F.expr(f"shiftleft(1L, int({ROW} % 64))"),
    )
