"""Reading the corpus tables and keeping small results of finished work."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.session import scratch_scope, work_path

# Bits of one row that bitmap_construct_agg makes, and most bits of a filter: 32 MB.
ROW_BITS = 1 << 15
MOST_BITS = 1 << 28


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def settle(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Runs ``build``, keeps its result as Parquet in the shared work folder and removes what it wrote on the way."""
    path = work_path(spark, name)
    with scratch_scope(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def parted(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be among ``keys``, and those whose key surely isn't.

    ``keys`` has one column of 64-bit hashes. Only a bitmap with 16 to 32 bits for each goes to the executors, so that
    large rows without a partner need not travel to be joined. One row in 16 at most is in the first part by chance; more
    are if ``keys`` has over 16 million rows, since the bitmap stops growing there.
    """
    n_bits = min(max(ROW_BITS, 1 << (16 * keys.count()).bit_length()), MOST_BITS)
    slot = lambda c: F.pmod(c, F.lit(n_bits))
    bit = slot(F.col(keys.columns[0]))
    bits = keys.groupBy(F.floor(bit / ROW_BITS).alias("bits_row")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("place") % 8).cast("int")) == 1, F.lit(False))
    # The row stays whole, so that none of its columns is taken for one of the bitmap.
    whole = rows.select(F.struct(*rows.columns).alias("row"), (slot(key) / ROW_BITS).cast("long").alias("row_bits"), (slot(key) % ROW_BITS).alias("place"))
    marked = whole.join(F.broadcast(bits), F.col("row_bits") == F.col("bits_row"), "left")
    return tuple(marked.where(c).select("row.*") for c in (found, ~found))
