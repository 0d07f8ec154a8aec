"""Genre flags packed into one integer mask.

Flag ``genreK`` (K = 1..19) becomes bit K-1.  A flag counts as set only when it
equals 1; NULL or any other value is unset.  Shared genres of two movies are the
one bits of the AND of their masks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.sources.tables import GENRE_COLUMNS


def flag_set(flag: Column) -> Column:
    return F.coalesce((flag == 1).cast("int"), F.lit(0))


def genre_mask(flags: list[str] = GENRE_COLUMNS) -> Column:
    """Sum over K of 2**(K-1) for every set flag, as a bigint."""
    bits = [F.shiftleft(flag_set(F.col(name)).cast("bigint"), k) for k, name in enumerate(flags)]
    mask = bits[0]
    for b in bits[1:]:
        mask = mask.bitwiseOR(b)
    return mask


def genre_count(flags: list[str] = GENRE_COLUMNS) -> Column:
    """Number of set flags."""
    total = flag_set(F.col(flags[0]))
    for name in flags[1:]:
        total = total + flag_set(F.col(name))
    return total.cast("int")


def shared_genres(mask_a: Column, mask_b: Column) -> Column:
    """Number of genres set in both masks (shared zeros do not count)."""
    return F.bit_count(mask_a.bitwiseAND(mask_b)).cast("int")
