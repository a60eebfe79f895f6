"""Lookup joins whose probe side may hold many null keys.

A null key can never match, but a shuffle join still hashes every null-key
row to the same partition. ``flag_found`` joins on (key, salt): rows with a
key use salt 0, like every dimension row, while null-key rows get a salt from
1 to ``buckets`` taken from a hash of ``spread_by``. Null-key rows therefore
spread over many partitions and still find no match, in a single pass over
the probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_found(df: DataFrame, key: str, dim_keys: DataFrame, flag: str, spread_by: list[str], buckets: int = 64) -> DataFrame:
    """Add boolean ``flag``: ``key`` is set and present in ``dim_keys`` (column ``key``)."""
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*spread_by), F.lit(buckets)) + 1).otherwise(F.lit(0))
    probe = df.withColumn("_salt", salt.cast("int"))
    dims = (
        dim_keys.where(F.col(key).isNotNull())
        .select(F.col(key).alias("_dim_key"))
        .distinct()
        .withColumn("_dim_salt", F.lit(0))
        .withColumn("_found", F.lit(True))
    )
    joined = probe.join(
        dims, (probe[key] == dims["_dim_key"]) & (probe["_salt"] == dims["_dim_salt"]), "left"
    )
    return joined.withColumn(flag, F.coalesce(F.col("_found"), F.lit(False))).drop(
        "_salt", "_dim_key", "_dim_salt", "_found"
    )
