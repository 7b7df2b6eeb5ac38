"""Prefilter rows with a fixed-size broadcast bitmap to avoid shuffling documents that cannot match a join."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import KEY

# Each page is one Spark bitmap of 2^15 bits, so 2^10 pages cap the broadcast bitmap at 4 MB.
_PAGE_BITS = 1 << 15
PAGES = 1 << 10


class PrefilterResult(NamedTuple):
    """``suspects`` holds all rows with a matching key, plus any false positives. ``cleared`` holds the rest."""

    suspects: DataFrame
    cleared: DataFrame


def prefilter_by_key(
    rows: DataFrame, keys_df: DataFrame, pages: int = PAGES
) -> PrefilterResult:
    """Split ``rows``, without shuffling them, by whether their ``KEY`` may be in the materialized ``keys_df``.

    Only ``suspects`` then needs an exact join. Rows with equal keys end up on the same side. If the keys would
    fill more than half of the bitmap, it is not built and all rows go to ``suspects``. ``pages`` must be a
    power of two.
    """
    if 2 * keys_df.count() > pages * _PAGE_BITS:
        return PrefilterResult(rows, rows.limit(0))
    page = F.shiftright(F.xxhash64(*KEY), 32).bitwiseAND(pages - 1)
    bit = F.xxhash64(*KEY).bitwiseAND(_PAGE_BITS - 1)
    # Repartition first: hashes spread evenly across pages and are far smaller to shuffle than per-task partial bitmaps.
    bits = (
        keys_df.select(page.alias("filter_page"), bit.alias("bit"))
        .distinct()
        .repartition("filter_page")
    )
    bitmaps = bits.groupBy("filter_page").agg(
        F.bitmap_construct_agg("bit").alias("filter_bits")
    )

    joined = rows.join(F.broadcast(bitmaps), page == F.col("filter_page"), "left")
    may_match = F.coalesce(
        _is_bit_set(F.col("filter_bits"), bit.cast("int")), F.lit(False)
    )
    return PrefilterResult(
        *(
            joined.filter(condition).drop(*bitmaps.columns)
            for condition in (may_match, ~may_match)
        )
    )


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return F.getbit(byte, bit.bitwiseAND(7)) == 1
