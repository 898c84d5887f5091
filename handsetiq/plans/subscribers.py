"""Jobs over the subscriber files, the stored profiles and the handset catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handsetiq.operators import catalog as catalog_ops
from handsetiq.operators import features as feature_ops
from handsetiq.operators import profiles as profile_ops
from handsetiq.operators import usage as usage_ops
from handsetiq.operators import usage_reports as reports
from handsetiq.operators.drift import feature_drift
from handsetiq.operators.retention import retention_curve
from handsetiq.plans.landing import store_catalog
from handsetiq.session import new_work_dir
from handsetiq.sources import tables

TRAIN_MONTH = "201503"
TEST_MONTH = "201504"
FEATURE_MONTHS = ["201503", "201504", "201505", "201506", "201507", "201508"]
BATCH_MONTH = "201501"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.subscriber_months(spark, base_dir)


def usage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usage history (one row per IMSI and month) derived from the raw files."""
    return usage_ops.usage_history(_raw(spark, base_dir))


def catalog_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded handset catalogue (brand, model, create_time)."""
    return catalog_ops.load_catalog(tables.handset_catalog(spark, base_dir))


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-profile table derived from the raw files and the stored profiles."""
    return profile_ops.current_profiles(_raw(spark, base_dir), tables.stored_profiles(spark, base_dir))


def load_handset_catalog(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert every crawled file into a stored catalogue table, by default a new one, and return it."""
    return store_catalog(tables.handset_catalog(spark, base_dir), store_dir or new_work_dir(spark, "catalog"))


def normalize_usage_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw subscriber row coded as a usage row, duplicates kept."""
    return usage_ops.normalize_usage(_raw(spark, base_dir))


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-profile table after every month is ingested."""
    return profile_table(spark, base_dir)


def build_feature_table(spark: SparkSession, base_dir: str, month: str = TRAIN_MONTH) -> DataFrame:
    """The 37-column handset-change feature table of one month."""
    raw = _raw(spark, base_dir)
    return feature_ops.feature_table(
        usage_ops.usage_history(raw),
        profile_ops.current_profiles(raw, tables.stored_profiles(spark, base_dir)),
        catalog_table(spark, base_dir),
        month,
    )


def features_for_months(spark: SparkSession, base_dir: str, months: Sequence[str] = tuple(FEATURE_MONTHS)) -> DataFrame:
    """Feature rows of several months stacked into one table."""
    raw = _raw(spark, base_dir)
    return feature_ops.features_for_months(
        usage_ops.usage_history(raw),
        profile_ops.current_profiles(raw, tables.stored_profiles(spark, base_dir)),
        catalog_table(spark, base_dir),
        months,
    )


def _batch_profiles(spark: SparkSession, base_dir: str, month: str) -> DataFrame:
    raw = _raw(spark, base_dir).where(F.col("month") == month)
    return profile_ops.month_profiles(raw).select(*profile_ops.PROFILE_COLUMNS)


def changed_profiles(spark: SparkSession, base_dir: str, month: str = BATCH_MONTH) -> DataFrame:
    """Profiles of one incoming month that are new or changed against the stored table."""
    return profile_ops.changed_profiles(_batch_profiles(spark, base_dir, month), tables.stored_profiles(spark, base_dir))


def handset_differs_from_profile(spark: SparkSession, base_dir: str, month: str = BATCH_MONTH) -> DataFrame:
    """Per subscriber of an incoming month: does the handset differ from a known stored one."""
    return profile_ops.handset_differs_from_profile(
        _batch_profiles(spark, base_dir, month), tables.stored_profiles(spark, base_dir)
    )


def known_subscribers(spark: SparkSession, base_dir: str, month: str = BATCH_MONTH) -> DataFrame:
    """Incoming raw rows of stored subscribers beside their stored handset."""
    raw = _raw(spark, base_dir).where(F.col("month") == month)
    return profile_ops.known_subscribers(raw, tables.stored_profiles(spark, base_dir))


def stale_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored profiles of subscribers missing from every monthly file."""
    return profile_ops.stale_profiles(tables.stored_profiles(spark, base_dir), _raw(spark, base_dir))


def subscriber_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (file, month): raw rows, distinct subscribers and rows with malformed counts, for load monitoring."""
    return reports.subscriber_file_counts(_raw(spark, base_dir))


def validate_subscriber_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine report: one row per raw row and problem (bad month, bad IMSI, bad counts, late, duplicate)."""
    return reports.validate_subscriber_rows(_raw(spark, base_dir))


def encode_band_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw value of the five coded fields with its code and row count, to audit the code tables."""
    return reports.encode_band_values(_raw(spark, base_dir))


def previous_month_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usage row with the previous calendar month's usage and handset and the usage of two months back."""
    return reports.previous_month_usage(usage_table(spark, base_dir))


def handset_change_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The handset-change label of every subscriber-month in the usage history."""
    return reports.handset_change_labels(usage_table(spark, base_dir))


def handset_age_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release month and handset age (30-day periods) of every subscriber-month's handset."""
    return reports.handset_age_by_month(usage_table(spark, base_dir), catalog_table(spark, base_dir))


def catalog_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: usage rows, rows whose handset is catalogued, and those with a release month."""
    return reports.catalog_match_rate(usage_table(spark, base_dir), catalog_table(spark, base_dir))


def change_rate_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly handset-change rate by the brand held in the previous month."""
    return reports.change_rate_by_brand(usage_table(spark, base_dir))


def brand_switch_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, handset changes counted from the previous brand to the new brand."""
    return reports.brand_switch_matrix(usage_table(spark, base_dir))


def subscriber_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subscriber: first and last month, months present and calendar months missing in between."""
    return reports.subscriber_tenure(usage_table(spark, base_dir))


def churned_subscribers(spark: SparkSession, base_dir: str, first_month: str = "201502", last_month: str = "201508") -> DataFrame:
    """(month, IMSI) for subscribers present in the previous calendar month and absent in this one."""
    return reports.churned_subscribers(usage_table(spark, base_dir), first_month, last_month)


def arpu_band_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month migration counts between revenue bands."""
    return reports.arpu_band_transitions(usage_table(spark, base_dir))


def top_handsets_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most used handset models of each month."""
    return reports.top_handsets_by_month(usage_table(spark, base_dir), 10)


def handset_changes_per_subscriber(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subscriber: months with a handset change and distinct known handsets seen."""
    return reports.handset_changes_per_subscriber(usage_table(spark, base_dir))


def usage_by_brand_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly usage totals and means per stored handset brand."""
    return reports.usage_by_brand_month(usage_table(spark, base_dir))


def net_upgrades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers whose network code went from 2G to 3G between consecutive months."""
    return reports.net_upgrades(usage_ops.usage_history_with_codes(_raw(spark, base_dir)))


def catalog_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue keys whose crawled rows disagree on the release month."""
    return catalog_ops.catalog_key_conflicts(tables.handset_catalog(spark, base_dir))


def catalog_case_twins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of catalogue keys that differ only in letter case."""
    return catalog_ops.catalog_case_twins(tables.handset_catalog(spark, base_dir))


def monthly_subscriber_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-month load and quality overview of the usage history."""
    return reports.monthly_subscriber_summary(usage_table(spark, base_dir), catalog_table(spark, base_dir))


def profile_upserts_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many profiles a month-by-month ingest writes each month, and how many are new."""
    return reports.profile_upserts_by_month(
        usage_ops.usage_history_with_codes(_raw(spark, base_dir)), tables.stored_profiles(spark, base_dir)
    )


def handset_retention_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, the share of subscribers who still use a new handset after each month."""
    return retention_curve(usage_table(spark, base_dir))


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every model feature has moved from the training month, for each later month."""
    later = [m for m in FEATURE_MONTHS if m > TRAIN_MONTH]
    return feature_drift(features_for_months(spark, base_dir, FEATURE_MONTHS), feature_ops.MODEL_INPUT_COLUMNS, TRAIN_MONTH, later)
