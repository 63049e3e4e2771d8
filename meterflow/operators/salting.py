"""Key salting to mitigate data skew by distributing hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import (
    materialize_to_parquet,
    materialize,
    get_task_count,
    working_tables,
)

SALT = "_salt"
MIN_ROWS_PER_SALT = 500_000


class KeySalter:
    """Assigns each key a number of salt buckets proportional to its row count.

    A key is hot if its row count exceeds the average per task. There are therefore fewer hot keys
    than tasks, and the broadcast hot-key table (two numbers per key) cannot grow with the data.

    Detecting hot keys takes one scan of the key columns. To skip that scan, pass ``counts``, a
    materialized DataFrame of the keys and their row ``count``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
    ):
        # Equal numbers of different types hash differently, so cast keys to this schema's types.
        typed_keys = [
            F.col(key).try_cast(rows.schema[key].dataType.simpleString())
            for key in keys
        ]
        self._key_hash = F.xxhash64(*typed_keys).alias("_key_hash")
        with working_tables(rows.sparkSession):
            if counts is None:
                counts = materialize_to_parquet(rows.groupBy(self._key_hash).count())
            else:
                counts = counts.select(self._key_hash, "count")
            self._hot_keys = _hot_keys(counts)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt combines a row hash, which splits a key within an input partition, with the
        partition ID, which separates exact duplicates. Both are stable across task retries.
        """
        hash_cols = [
            rows[i] for i, (_, dtype) in enumerate(rows.dtypes) if _is_hashable(dtype)
        ]
        salt_hash = F.hash(*hash_cols).cast("long") + F.spark_partition_id()
        return self._with_salt(rows, F.pmod(salt_hash, F.col("_salts")).cast("int"))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across its key's salt buckets so it joins with every salted match."""
        return self._with_salt(
            rows, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot_keys is None:
            return rows.withColumn(SALT, F.lit(0))
        return (
            rows.select("*", self._key_hash)
            .join(F.broadcast(self._hot_keys), "_key_hash", "left")
            .fillna(1, ["_salts"])
            .select(*rows.columns, salt.alias(SALT))
        )


def _hot_keys(counts: DataFrame) -> DataFrame | None:
    """Return the salt count (``_salts``) per hot ``_key_hash``, or None if no key is hot."""
    total_rows, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, (total_rows or 0) / get_task_count(counts.sparkSession)
    )
    if (max_count or 0) <= rows_per_salt:
        return None
    n_salts = F.ceil(F.max("count") / rows_per_salt).cast("int").alias("_salts")
    hot_key_counts = counts.filter(F.col("count") > rows_per_salt)
    return materialize(hot_key_counts.groupBy("_key_hash").agg(n_salts))


def _is_hashable(kind: str) -> bool:
    return "map<" not in kind and "variant" not in kind
