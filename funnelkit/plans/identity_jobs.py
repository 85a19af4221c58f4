"""Identity jobs over the CRM, tag, payment and member exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import split_keep, strip_phone_prefix
from funnelkit.operators import identity
from funnelkit.schemas import PAYMENT_LAYOUT
from funnelkit.session import fresh_dir, read_table
from funnelkit.sources.text import compact_files, read_lines, split_fields


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def run_crm_tag_join(crm_lines: DataFrame, tag_lines: DataFrame, output_dir: str,
                     files: int | None = None) -> DataFrame:
    """Join CRM and tag exports into 271-field records and write them as tab-separated text.

    The output has ``files`` files, or as many as its size calls for. Returns the written records read back, as
    (phone, line).
    """
    return _write_records(identity.crm_tag_join(crm_lines, tag_lines), output_dir, files)


def _write_records(joined: DataFrame, output_dir: str, files: int | None = None) -> DataFrame:
    if files is None:
        joined.select(F.col("line").alias("value")).hint("rebalance").write.text(output_dir)
    else:
        compact_files(joined, output_dir, files)
    back = joined.sparkSession.read.text(output_dir)
    return back.select(F.get(split_keep("value", "\t"), 1).alias("phone"), F.col("value").alias("line"))


def run_crm_tag_join_files(spark: SparkSession, crm_paths: str | list[str], tag_paths: str | list[str],
                           output_dir: str, files: int | None = None) -> DataFrame:
    """The CRM job from raw export files: read both exports as text lines (with their file), join and write."""
    crm = read_lines(spark, crm_paths, with_path=True).withColumnRenamed("value", "line")
    tags = read_lines(spark, tag_paths, with_path=True).withColumnRenamed("value", "line")
    return run_crm_tag_join(crm, tags, output_dir, files)


def crm_tag_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM and tag exports joined per phone into 271-field records, written as text and read back."""
    return run_crm_tag_join(_lines(spark, tables_dir, "crm_lines"), _lines(spark, tables_dir, "tag_lines"),
                            fresh_dir(spark, "crm-tags"))


def crm_place_filter(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Joined CRM-tag records mentioning either of two place names (default: the two most common CRM cities)."""
    crm, tags = _lines(spark, tables_dir, "crm_lines"), _lines(spark, tables_dir, "tag_lines")
    joined = identity.crm_tag_join(crm, tags)
    if terms is None:
        joined = joined.checkpoint()  # read twice: for the cities and for the records
        terms = identity.common_values(joined, 17, 2)
    return _write_records(identity.place_filter(joined, terms), fresh_dir(spark, "crm-places"))


def clean_crm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First CRM cleaning pass: quotes stripped, eleven-character phone field."""
    return identity.clean_crm(_lines(spark, tables_dir, "crm_lines")).select("path", "line")


def crm_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM and tag lines failing validation, written to a quarantine folder and read back."""
    rejected = identity.rejected_rows(_lines(spark, tables_dir, "crm_lines"), _lines(spark, tables_dir, "tag_lines"))
    out = fresh_dir(spark, "crm-quarantine")
    rejected.write.parquet(out)
    return spark.read.parquet(out).select("source", "path", "line", "reason")


def _payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.pseudonymize(_lines(spark, tables_dir, "payment_lines"))


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.member_pairs(_lines(spark, tables_dir, "member_lines"))


def daily_payer_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment day: distinct payers and their member matches."""
    return identity.daily_match_summary(_payers(spark, tables_dir), _members(spark, tables_dir))


def payer_identity_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct payer identity flagged as exact, phone or email member match."""
    return identity.match_identities(_payers(spark, tables_dir), _members(spark, tables_dir))


def unmatched_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer identities with no exact member pair."""
    return identity.unmatched_identities(_payers(spark, tables_dir), _members(spark, tables_dir))


def identity_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct member pairs, phones and emails, and distinct payment field-4 values."""
    return identity.identity_cardinality(_members(spark, tables_dir), _lines(spark, tables_dir, "payment_lines"))


def pseudonymize_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with phone and email replaced by SHA-256 hashes."""
    return _payers(spark, tables_dir)


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of CRM phones (field 1) and normalized payer phones (field 3)."""
    crm = _lines(spark, tables_dir, "crm_lines")
    crm_fields = split_keep(F.replace(F.col("line"), F.lit('"'), F.lit("")), "\t")
    a = crm.select(crm_fields.alias("f")).where(F.size("f") >= 2).select(F.get("f", 1).alias("key"))
    b = identity.payment_fields(_lines(spark, tables_dir, "payment_lines")).select(
        strip_phone_prefix(F.get(F.col("fields"), 3)).alias("key"))
    return identity.audience_overlap(a, b)


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment day, per-file distinct keys against the day's distinct keys."""
    return identity.cross_file_duplicates(_lines(spark, tables_dir, "payment_lines"))


def distinct_payer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (order, app, channel) keys across all payment files."""
    return identity.distinct_keys(_lines(spark, tables_dir, "payment_lines"))


def read_delimited_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment lines as named columns by position, without quote handling."""
    return split_fields(_lines(spark, tables_dir, "payment_lines"), "line", "\t", PAYMENT_LAYOUT)


def unified_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones and emails of CRM, payments and members resolved into persons."""
    return identity.unified_customers(*[_lines(spark, tables_dir, name) for name in ("crm_lines", "payment_lines", "member_lines")])


def payer_tag_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer tags that are more common among paying customers than among all, to choose audiences."""
    return identity.payer_tag_lift(*[_lines(spark, tables_dir, name) for name in ("crm_lines", "tag_lines", "payment_lines")])
