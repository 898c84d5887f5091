"""Month-by-month ingest of the subscriber files into stored tables.

For each month, in order: the usage rows of that month (chosen by each row's
own month column) replace the month's partition of the usage table, the
month's quarantine report (malformed counts, bad ids, late and repeated rows)
is rewritten beside it, and changed profiles go to the :class:`ProfileTable`.
Text that is not a valid yyyyMM is stored and reported like any other month; an
empty one is stored as null.

Once a month is stored, its files are recorded with their row counts and a
checksum that doesn't depend on the order of rows. A stopped run thus resumes
where it ended and a repeated run changes nothing, while a late file, or one sent
again with other values, brings its months in again. Profiles that came from a
month's old rows are then derived anew from all stored months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handsetiq.operators import usage as usage_ops
from handsetiq.operators.profile_table import ProfileTable, profile_rows
from handsetiq.operators.usage_reports import validate_subscriber_rows
from handsetiq.session import Scratch
from handsetiq.sources.sinks import is_written, replace_partitions
from handsetiq.sources.tables import SUBSCRIBER_COLUMNS

USAGE_SCHEMA = "IMSI string, brand string, model string, data int, call_duration int, msg_num int, ARPU int, net int, sex int, age int, file_name string, month string"
FILES_SCHEMA = "file_name string, rows long, checksum decimal(38,0), month string"
QUARANTINE_SCHEMA = "file_name string, IMSI string, problem string, month string"


def _among(month: Column, months: Sequence[str | None]) -> Column:
    """Whether a month is one of ``months``, where null or empty text stands for a missing one."""
    named = month.isin([m for m in months if m])
    return F.coalesce(named, F.lit(False)) | (F.coalesce(month, F.lit("")) == "") if not all(months) else named


class SubscriberIngest:
    def __init__(self, spark: SparkSession, root: str, profile_buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.profiles = ProfileTable(spark, f"{self.root}/profiles", profile_buckets)

    @property
    def usage_path(self) -> str:
        return f"{self.root}/usage"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def files_path(self) -> str:
        return f"{self.root}/ingested_files"

    @staticmethod
    def _sources(raw: DataFrame) -> DataFrame:
        """What each file brought to each month: its rows, and the sum of their hashes."""
        # A hash passes over nulls, so it also takes in which fields are null.
        fields = [c for c in SUBSCRIBER_COLUMNS if c != "file_name"]
        content = F.xxhash64(*fields, *[F.isnull(c) for c in fields])
        return raw.groupBy("file_name", F.nullif("month", F.lit("")).alias("month")).agg(F.count(F.lit(1)).alias("rows"), F.sum(content.cast("decimal(28,0)")).alias("checksum"))

    def _ingested_files(self) -> DataFrame:
        if not is_written(self.spark, self.files_path):
            return self.spark.createDataFrame([], FILES_SCHEMA)
        return self.spark.read.schema(FILES_SCHEMA).parquet(self.files_path)

    def months_with_news(self, sources: DataFrame) -> set[str | None]:
        """Months for which ``sources`` has a file that was not ingested yet, or that holds other rows now."""
        new, old, same = sources.alias("new"), self._ingested_files().alias("old"), F.lit(True)
        for c in ("month", "file_name", "rows", "checksum"):
            same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
        return {r["month"] for r in new.join(old, same, "left_anti").select("month").distinct().collect()}

    def completed_months(self) -> list[str]:
        """The months stored so far, with empty text for rows without one."""
        return sorted(r["month"] or "" for r in self._ingested_files().select("month").distinct().collect())

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(USAGE_SCHEMA).parquet(self.usage_path)

    def ingest_months(self, raw: DataFrame, months: list[str | None], sources: DataFrame | None = None) -> None:
        """Ingest several months in one pass per output.

        Each output is written once for all of them: the usage and quarantine
        partitions of exactly these months are replaced, and the profile
        changes go in together. Because
        the profile merge does not depend on order, this equals ingesting the
        months one at a time, at the cost of one scan instead of one per month.
        ``sources`` says what each file of ``raw`` brought, if that is known already.
        """
        months = sorted({m or "" for m in months})
        if not months:
            return
        rows = raw.where(_among(F.col("month"), months))
        replace_partitions(usage_ops.usage_rows_with_source(rows), self.usage_path, "month")
        report = validate_subscriber_rows(rows)
        # A row without a problem makes sure that each month's old report is replaced.
        blank = self.spark.createDataFrame([(None, None, None, m) for m in months], QUARANTINE_SCHEMA)
        replace_partitions(report.select("file_name", "IMSI", "problem", "month").unionByName(blank), self.quarantine_path, "month")
        again = sorted(set(months) & set(self.completed_months()))
        # The usage table holds a subscriber once a month; only null and empty months are taken together.
        self.profiles.merge(profile_rows(self._stored().where(_among(F.col("month"), months))), one_each=len(months) == 1 and months != [""])
        if again:
            self.profiles.derive_again(_among(F.col("src.month"), again), self._stored())
        brought = self._sources(rows) if sources is None else sources.where(_among(F.col("month"), months))
        replace_partitions(brought, self.files_path, "month")

    def ingest_month(self, raw: DataFrame, month: str) -> None:
        self.ingest_months(raw, [month])

    def run(
        self, raw: DataFrame, stored: DataFrame, months: Sequence[str] | None = None, stop_after: str | None = None,
        one_pass: bool = True,
    ) -> list[str]:
        """Ingest ``months`` (default: every month present), skipping those whose files were all ingested.

        ``stop_after`` ends the run after that month, as an interrupted run would.
        With ``one_pass`` (a backfill) the pending months share one scan per
        output; otherwise they are ingested one at a time in order. Both give
        the same tables. Returns the months ingested by this call.

        The rows of the pending months are set aside, each month on its own. A new
        store needs them all, so ``raw`` is read once, and what its files bring is
        seen from the rows set aside. Later ``raw`` is first read for news alone.
        """
        self.profiles.initialize(stored)
        steps = Scratch(self.spark, "pending-months")
        # Partitions don't tell empty text from null, so the month itself stays a column.
        raw = raw.withColumn("pending_month", F.concat(F.lit("m"), F.coalesce("month", F.lit(""))))
        is_new = not is_written(self.spark, self.files_path)
        if is_new:
            raw = steps.write(raw, "pending_month")
        sources = steps.write(self._sources(raw))
        news = {m or "" for m in self.months_with_news(sources)}
        wanted = news if months is None else news & {m or "" for m in months}
        pending = sorted(m for m in wanted if stop_after is None or m <= stop_after)
        if pending:
            rows = raw if is_new else steps.write(raw.where(_among(F.col("month"), pending)), "pending_month")
            for group in [pending] if one_pass else [[m] for m in pending]:
                self.ingest_months(rows.where(F.col("pending_month").isin([f"m{m}" for m in group])).drop("pending_month"), group, sources)
        steps.drop()
        return pending

    def reingest(self, raw: DataFrame, month: str) -> None:
        """Load a month again (a corrected file): usage and quarantine are replaced, its profiles derived anew."""
        self.ingest_month(raw, month)

    def rows_by_file(self) -> DataFrame:
        """How many rows of the usage table came from each file."""
        return self._stored().groupBy("file_name").count()

    def usage(self) -> DataFrame:
        return self._stored().select(*usage_ops.USAGE_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path).where(F.col("problem").isNotNull())
