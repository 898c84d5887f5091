"""The current-profile table: one row per subscriber, kept in hash buckets of the IMSI.

Every profile row carries ``src``: the ordering key of the subscriber row it
came from (month, file name, then the usage history's tie-break order), or null
for rows of the original table. A row replaces the current one only where its
``src`` is greater. Files may thus arrive in any order, an older month never
overwrites a newer profile, and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handsetiq.operators import usage as usage_ops
from handsetiq.operators.profiles import PROFILE_COLUMNS
from handsetiq.session import Scratch
from handsetiq.sources.sinks import is_written, upsert_table

SRC_FIELDS = [
    ("month", "string"), ("file_name", "string"), ("data", "int"), ("call_duration", "int"), ("msg_num", "int"),
    ("ARPU", "int"), ("brand", "string"), ("model", "string"), ("net", "int"), ("sex", "int"), ("age", "int"),
]
SRC_TYPE = "struct<" + ",".join(f"{n}:{t}" for n, t in SRC_FIELDS) + ">"
ROW_SCHEMA = "IMSI string, net int, sex int, age int, brand string, model string, src " + SRC_TYPE + ", gone boolean"


def profile_rows(coded: DataFrame) -> DataFrame:
    """Coded subscriber rows as rows of the profile table."""
    src = F.struct(*[F.col(n) for n, _ in SRC_FIELDS]).cast(SRC_TYPE)
    return coded.select(*PROFILE_COLUMNS, src.alias("src"), F.lit(False).alias("gone"))


def newest(rows: DataFrame) -> DataFrame:
    """Per IMSI the row with the greatest ``src`` (null lowest).

    Rows are brought together by a hash of the IMSI and sorted once, by that hash first.
    """
    rest = [c for c in rows.columns if c not in ("IMSI", "src")]
    return rows.withColumn("_key", F.xxhash64("IMSI")).repartition("_key").groupBy("_key", "IMSI").agg(F.max(F.struct("src", *rest)).alias("_w")).select("IMSI", *[F.col(f"_w.{c}").alias(c) for c in rows.columns if c != "IMSI"])


class ProfileTable:
    """The table below ``root``, and beside it the original table, on which subscribers fall back.

    ``buckets`` is fixed for the life of a table; a bucket should fit in a task.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self._spark = spark
        self._current, self._original = f"{root.rstrip('/')}/current", f"{root.rstrip('/')}/original"
        self._buckets = buckets

    def initialize(self, stored: DataFrame) -> ProfileTable:
        """Begin with a stored profile table (once; later calls keep what is there)."""
        if not is_written(self._spark, self._original):
            rows = stored.select(F.col("imsi").alias("IMSI"), "net", "sex", "age", "brand", "model", F.lit(None).cast(SRC_TYPE).alias("src"), F.lit(False).alias("gone"))
            rows.write.mode("overwrite").parquet(self._original)
        if not is_written(self._spark, self._current):
            upsert_table(self.original(), self._current, "IMSI", self._buckets)
        return self

    def original(self) -> DataFrame:
        return self._spark.read.schema(ROW_SCHEMA).parquet(self._original)

    def rows(self) -> DataFrame:
        """The table with ``src``; subscribers whose only rows were taken back are marked ``gone``."""
        if not is_written(self._spark, self._current):
            return self._spark.createDataFrame([], ROW_SCHEMA)
        return self._spark.read.schema(ROW_SCHEMA).parquet(self._current).drop("bucket")

    def current(self) -> DataFrame:
        """The current-profile table (IMSI, net, sex, age, brand, model)."""
        return self.rows().where(~F.col("gone")).select(*PROFILE_COLUMNS)

    def merge(self, candidates: DataFrame, one_each: bool = False) -> None:
        """Take in the newest of the candidate rows wherever it is newer than the subscriber's current one.

        With ``one_each`` the candidates hold each IMSI once, so none has to be chosen.
        """
        now = self.rows().where(~F.col("gone")).select("IMSI", F.col("src").alias("_now"), F.lit(True).alias("_known"))
        newer = F.col("_known").isNull() | F.coalesce(F.struct("src") > F.struct("_now"), F.lit(False))
        self._upsert((candidates if one_each else newest(candidates)).join(now, "IMSI", "left").where(newer).drop("_now", "_known"))

    def derive_again(self, replaced: Column, usage: DataFrame) -> None:
        """Choose anew the profiles that came from rows for which ``replaced`` holds, a condition on ``src``.

        They are taken from all of ``usage`` (coded rows) and the original table.
        """
        old = self.rows().where(F.col("src").isNotNull() & ~F.col("gone") & replaced).select("IMSI", F.col("src").alias("_old"))
        known = profile_rows(usage).unionByName(self.original())
        now = newest(known.join(old.select("IMSI"), "IMSI", "left_semi"))
        changed = old.join(now, "IMSI", "left").where(~F.col("_old").eqNullSafe(F.col("src")))
        self._upsert(changed.drop("_old").withColumn("gone", F.coalesce("gone", F.lit(True))))

    def _upsert(self, changes: DataFrame) -> None:
        # Written first: the changes are read twice, and come from the table that they go to.
        scratch = Scratch(self._spark, "profile-changes")
        upsert_table(scratch.write(changes), self._current, "IMSI", self._buckets)
        scratch.drop()
