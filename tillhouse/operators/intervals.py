"""Helpers for running a point-in-interval range join as an equi-join.

Time is divided into aligned blocks of 1, 2, 4, ... microseconds (dyadic intervals). An interval
decomposes into at most two blocks of each size, and a timestamp falls in one block of each size.
They share exactly one block if the interval contains the timestamp, and none otherwise. Joining on
the block finds the matches without comparing any other pair, and spreads a hot key over many tasks.

Each row explodes into up to 60 rows, so callers first filter both sides to the keys that need this join.
"""

from pyspark.sql import DataFrame

BLOCK_KEYS = ("_size", "_block")

# 2 ** 59 microseconds cover the range from year 1 to beyond year 9999.
_MAX_BLOCK_LEVEL = 59
_BLOCK_LEVELS_EXPR = f"explode(sequence(0, {_MAX_BLOCK_LEVEL})) as _size"


def _to_microseconds(time_col: str) -> str:
    return f"cast(cast({time_col} - timestamp_ntz'0001-01-01 00:00:00' as decimal(19, 6)) * 1000000 as bigint)"


def explode_timestamp_blocks(df: DataFrame, time_col: str) -> DataFrame:
    """Explode each row into one row per block that contains its ``time_col`` timestamp."""
    return (
        df.selectExpr("*", f"{_to_microseconds(time_col)} as _at")
        .selectExpr("*", _BLOCK_LEVELS_EXPR)
        .selectExpr("*", "shiftright(_at, _size) as _block")
        .drop("_at")
    )


def explode_interval_blocks(df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each row into one row per block of its interval. A null ``end`` means open-ended.

    Among the blocks of one size that fit in the interval, only the first and last can lack the
    sibling needed to merge into a block of the next size.
    """
    open_end = f"{2**_MAX_BLOCK_LEVEL}L"
    unpaired_blocks = (
        "array(if(_low % 2 = 1, _low, null), if(_high % 2 = 1, _high - 1, null))"
    )
    return (
        df.selectExpr(
            "*",
            f"{_to_microseconds(start)} as _a",
            f"coalesce({_to_microseconds(end)}, {open_end}) as _b",
        )
        .selectExpr("*", _BLOCK_LEVELS_EXPR)
        .selectExpr(
            "*",
            "shiftright(_a - 1, _size) + 1 as _low",
            "shiftright(_b, _size) as _high",
        )
        .filter("_low < _high")
        .selectExpr("*", f"explode({unpaired_blocks}) as _block")
        .filter("_block is not null")
        .drop("_a", "_b", "_low", "_high")
    )
