"""Identity matching over delimited exports: CRM and tag validation and joining, payer pseudonymization, and
matching hashed payer identities to community members.

Exports are read as raw lines and split without quote handling, so field counts are checked exactly as written.
Every set comparison is a join to a distinct key set (each key once on the member side), never a cross product.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import sha256_hex, split_drop_trailing, split_keep, strip_phone_prefix
from funnelkit.operators.components import connected_components
from funnelkit.schemas import CRM_PHONE, CRM_WIDTH, PAYMENT_LAYOUT, PHONE_LENGTH, TAG_PHONE, TAG_WIDTH
from funnelkit.session import checkpoint_root

# ---- CRM and tag exports ------------------------------------------------------------------------------------------


def _unquoted(col: str = "line") -> Column:
    return F.replace(F.col(col), F.lit('"'), F.lit(""))


def clean_crm(lines: DataFrame) -> DataFrame:
    """Strip every '"' and keep lines whose field 1 has exactly eleven characters (no width check)."""
    cleaned = lines.withColumn("line", _unquoted())
    fields = split_keep("line", "\t")
    return cleaned.where(F.length(F.get(fields, CRM_PHONE)) == PHONE_LENGTH)


def _crm_fields(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumn("clean", _unquoted())
    return cleaned.withColumn("fields", split_keep("clean", "\t"))


def _tag_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_keep("line", "\t"))


def _reason(fields: Column, width: int, phone_at: int) -> Column:
    return (F.when(F.size(fields) != width, F.lit("field_count"))
            .when(F.length(F.get(fields, phone_at)) != PHONE_LENGTH, F.lit("key_length")))


def valid_crm(lines: DataFrame, flagged_only: bool = False) -> DataFrame:
    """Cleaned CRM rows of exactly 49 fields whose phone has eleven characters; ``flagged_only`` adds field 5 = '1'."""
    rows = _crm_fields(lines).where(_reason(F.col("fields"), CRM_WIDTH, CRM_PHONE).isNull())
    if flagged_only:
        rows = rows.where(F.get(F.col("fields"), 5) == "1")
    return rows.select("path", F.get(F.col("fields"), CRM_PHONE).alias("phone"), F.col("clean").alias("line"), "fields")


def valid_tags(lines: DataFrame) -> DataFrame:
    """Tag rows of exactly 223 fields whose field 221 (the phone) has eleven characters."""
    rows = _tag_fields(lines).where(_reason(F.col("fields"), TAG_WIDTH, TAG_PHONE).isNull())
    return rows.select("path", F.get(F.col("fields"), TAG_PHONE).alias("phone"), "line", "fields")


def rejected_rows(crm_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """CRM and tag lines that fail validation, with the original line and the reason (field count, key length)."""
    crm = _crm_fields(crm_lines).select(F.lit("crm").alias("source"), "path", "line",
                                        _reason(F.col("fields"), CRM_WIDTH, CRM_PHONE).alias("reason"))
    tag = _tag_fields(tag_lines).select(F.lit("tag").alias("source"), "path", "line",
                                        _reason(F.col("fields"), TAG_WIDTH, TAG_PHONE).alias("reason"))
    return crm.unionByName(tag).where(F.col("reason").isNotNull())


def _one_per_phone(rows: DataFrame) -> DataFrame:
    # min() combines partially, so a phone exported many times is reduced before the shuffle.
    return rows.groupBy("phone").agg(F.min("line").alias("line"))


def crm_tag_join(crm_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """One 271-field record per phone present in both exports: CRM 0-5, tags 0-8, CRM 6-48, tags 9-222 without 221.

    Each side first keeps its smallest line per phone, so both join sides are unique on the key.
    """
    crm = _one_per_phone(valid_crm(crm_lines)).select("phone", split_keep("line", "\t").alias("c"))
    tag = _one_per_phone(valid_tags(tag_lines)).select("phone", split_keep("line", "\t").alias("t"))
    joined = crm.join(tag, "phone", "inner")
    fields = F.concat(
        F.slice("c", 1, 6), F.slice("t", 1, 9), F.slice("c", 7, 43),
        F.slice("t", 10, TAG_PHONE - 9), F.slice("t", TAG_PHONE + 2, TAG_WIDTH - TAG_PHONE - 1),
    )
    return joined.select("phone", F.array_join(fields, "\t").alias("line"))


def payer_tag_lift(crm_lines: DataFrame, tag_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Per tag and value: the customers who have it, the payers among them, and how much more often they pay than all do.

    Customers are the phones of ``crm_tag_join`` with the tag line kept there; payers made a successful payment from their
    phone. The empty value counts as a value. ``lift`` is null if nobody pays.
    """
    customers = _one_per_phone(valid_tags(tag_lines)).join(valid_crm(crm_lines).select("phone"), "phone", "left_semi")
    fields = payment_lines.select(split_keep("line", "\t").alias("f")).where(F.get("f", PAYMENT_LAYOUT.index("status")) == "SUCCESS")
    payers = fields.select(strip_phone_prefix(F.get("f", PAYMENT_LAYOUT.index("phone"))).alias("phone"), F.lit(1).alias("pays")).distinct()
    tags = F.slice(split_keep("line", "\t"), 2, TAG_PHONE - 1)
    values = customers.join(payers, "phone", "left").select("pays", F.posexplode(tags).alias("tag", "value"))
    counts = values.groupBy((F.col("tag") + 1).alias("tag"), "value").agg(F.count("*").alias("customers"), F.count("pays").alias("payers"))
    # Every customer has one value of each tag, so the values of a tag add up to all customers and all payers.
    of_tag = Window.partitionBy("tag")
    usual = F.nullif(F.sum("payers").over(of_tag), F.lit(0)) / F.sum("customers").over(of_tag)
    return counts.withColumn("lift", F.col("payers") / F.col("customers") / usual)


def place_filter(joined: DataFrame, terms: Sequence[str], fields: Sequence[int] = (41, 50)) -> DataFrame:
    """Joined records whose address fields (joined 41 and 50: CRM 32 and 41) contain any term, case-sensitive."""
    parts = split_keep("line", "\t")
    cond = F.lit(False)
    for i in fields:
        for term in terms:
            cond = cond | F.coalesce(F.get(parts, i).contains(F.lit(term)), F.lit(False))
    return joined.where(cond)


def common_values(joined: DataFrame, field: int = 17, n: int = 2) -> list[str]:
    """The ``n`` most common non-empty values of a joined field (ties: the smaller), e.g. the CRM city."""
    value = F.get(split_keep("line", "\t"), field)
    top = (joined.select(value.alias("v")).where(F.length("v") > 0).groupBy("v").count()
           .orderBy(F.col("count").desc(), F.col("v").asc()).limit(n).collect())
    return [r["v"] for r in top]


# ---- Payments and members -----------------------------------------------------------------------------------------


def payment_fields(lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """Payment lines split on tab with trailing empty fields dropped; lines with fewer than ``min_fields`` ignored."""
    return (lines.withColumn("fields", split_drop_trailing("line", "\t"))
            .where(F.size("fields") >= min_fields))


def pseudonymize(lines: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Per payment line: day, order number, and unsalted SHA-256 of the normalized phone and of the email."""
    rows = payment_fields(lines)
    phone = strip_phone_prefix(F.get(F.col("fields"), 3))
    return rows.select("pay_day", F.get(F.col("fields"), 0).alias("order_no"),
                       sha256_hex(phone, charset).alias("phone_hash"),
                       sha256_hex(F.get(F.col("fields"), 4), charset).alias("email_hash"))


def member_pairs(lines: DataFrame) -> DataFrame:
    """Member (phone hash, email hash) pairs: quotes removed, split keeping trailing empties, two fields at least."""
    fields = split_keep(_unquoted(), "\t")
    return (lines.select(fields.alias("f")).where(F.size("f") >= 2)
            .select(F.get("f", 0).alias("m_phone"), F.get("f", 1).alias("m_email")))


def match_identities(payers: DataFrame, members: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Flag each distinct payer (phone_hash, email_hash) [per ``keys``] as an exact member match, or else a phone
    and/or email match.

    Members are reduced to three distinct key sets (pairs, phones, emails), each joined on its own key.
    """
    pairs = payers.select(*keys, "phone_hash", "email_hash").distinct()
    exact = members.select(F.col("m_phone").alias("phone_hash"), F.col("m_email").alias("email_hash"),
                           F.lit(1).alias("_exact")).distinct()
    phones = members.select(F.col("m_phone").alias("phone_hash"), F.lit(1).alias("_phone")).distinct()
    emails = members.select(F.col("m_email").alias("email_hash"), F.lit(1).alias("_email")).distinct()
    out = (pairs.join(exact, ["phone_hash", "email_hash"], "left")
           .join(phones, "phone_hash", "left")
           .join(emails, "email_hash", "left"))
    is_exact = F.col("_exact").isNotNull()
    return out.select(
        *keys, "phone_hash", "email_hash",
        is_exact.cast("int").alias("exact"),
        (~is_exact & F.col("_phone").isNotNull()).cast("int").alias("phone_match"),
        (~is_exact & F.col("_email").isNotNull()).cast("int").alias("email_match"),
    )


def daily_match_summary(payers: DataFrame, members: DataFrame) -> DataFrame:
    """Per payment day: distinct payers, exact, phone-only and email-only matches, their total and matched payers."""
    flagged = match_identities(payers, members, keys=["pay_day"])
    return flagged.groupBy("pay_day").agg(
        F.count("*").alias("payers"),
        F.sum("exact").cast("bigint").alias("exact_matches"),
        F.sum("phone_match").cast("bigint").alias("phone_matches"),
        F.sum("email_match").cast("bigint").alias("email_matches"),
        (F.sum("exact") + F.sum("phone_match") + F.sum("email_match")).cast("bigint").alias("total_matches"),
        F.count_if((F.col("exact") + F.col("phone_match") + F.col("email_match")) > 0).alias("matched_payers"),
    )


def unmatched_identities(payers: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct payer pairs with no exact member pair (partial matches are still listed)."""
    pairs = payers.select("phone_hash", "email_hash").distinct()
    exact = members.select(F.col("m_phone").alias("phone_hash"), F.col("m_email").alias("email_hash"))
    return pairs.join(exact, ["phone_hash", "email_hash"], "left_anti")


def identity_cardinality(members: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Distinct member pairs, phones and emails, and distinct raw payment field-4 values, as one row.

    The two sources are unioned as tagged values and counted in one aggregate, with no join between them.
    """
    tagged = members.select(F.lit("m").alias("k"), F.col("m_phone").alias("a"), F.col("m_email").alias("b")).unionByName(
        payment_fields(payment_lines).select(F.lit("p").alias("k"), F.get("fields", 4).alias("a"),
                                             F.lit(None).cast("string").alias("b")))
    is_m, is_p = F.col("k") == "m", F.col("k") == "p"
    return tagged.agg(
        F.count_distinct(F.when(is_m, F.col("a")), F.when(is_m, F.col("b"))).alias("member_pairs"),
        F.count_distinct(F.when(is_m, F.col("a"))).alias("member_phones"),
        F.count_distinct(F.when(is_m, F.col("b"))).alias("member_emails"),
        F.count_distinct(F.when(is_p, F.col("a"))).alias("payer_field4"),
    )


def audience_overlap(a_keys: DataFrame, b_keys: DataFrame) -> DataFrame:
    """Sizes of two key sets (column ``key``) and of their intersection, as one row; duplicates count once."""
    tagged = (a_keys.select("key", F.lit(1).alias("in_a"), F.lit(0).alias("in_b"))
              .unionByName(b_keys.select("key", F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))))
    per_key = tagged.groupBy("key").agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    return per_key.agg(
        F.count_if(F.col("in_a") == 1).alias("a_keys"),
        F.count_if(F.col("in_b") == 1).alias("b_keys"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("overlap"),
    )


def joined_key(fields: str, positions: Sequence[int], sep: str = ",") -> Column:
    """Fields at ``positions`` of an array column joined by ``sep``."""
    return F.concat_ws(sep, *[F.get(F.col(fields), i) for i in positions])


def cross_file_duplicates(lines: DataFrame, positions: Sequence[int] = (0, 1, 2, 4)) -> DataFrame:
    """Per day: the sum of per-file distinct keys, the day's distinct keys, and the difference (keys repeated
    across files). Computed from distinct (day, file, key) rows, with no distinct counts inside a group."""
    keyed = payment_fields(lines).select("pay_day", "path", joined_key("fields", positions).alias("key")).distinct()
    per_key = keyed.groupBy("pay_day", "key").agg(F.count("*").alias("files"))
    return per_key.groupBy("pay_day").agg(
        F.sum("files").cast("bigint").alias("per_file_keys"),
        F.count("*").alias("distinct_keys"),
    ).withColumn("cross_file_repeats", F.col("per_file_keys") - F.col("distinct_keys"))


def distinct_keys(lines: DataFrame, positions: Sequence[int] = (0, 1, 2), min_fields: int = 3) -> DataFrame:
    """Distinct values of selected payment fields joined by ',' across all input files."""
    return payment_fields(lines, min_fields).select(joined_key("fields", positions).alias("key")).distinct()


# ---- Unified customers --------------------------------------------------------------------------------------------


def _raw_identifiers(fields: Column, phone_at: int, email_at: int) -> tuple[Column, Column]:
    """Hashed phone and email of a line that holds them as text; null where a value is empty or no phone."""
    phone = strip_phone_prefix(F.get(fields, phone_at))
    # Only A-Z change, so that other alphabets keep the spelling that their hashes were made from.
    email = F.translate(F.get(fields, email_at), ascii_uppercase, ascii_lowercase)
    return (F.when(F.length(phone) == PHONE_LENGTH, F.concat(F.lit("p"), sha256_hex(phone))),
            F.when(F.length(email) > 0, F.concat(F.lit("e"), sha256_hex(email))))


def line_identifiers(crm_lines: DataFrame, payment_lines: DataFrame, member_lines: DataFrame) -> DataFrame:
    """The distinct (``source``, ``phone``, ``email``) of all lines, as ``p`` or ``e`` and a SHA-256 hash.

    Members come with hashes; CRM and payment values are normalized and hashed. Lines without either are left out.
    """
    def of(lines: DataFrame, source: str, line: Column, width: Column, identifiers: tuple[Column, Column]) -> DataFrame:
        rows = lines.select(split_keep(line, "\t").alias("f")).where(width)
        return rows.select(F.lit(source).alias("source"), identifiers[0].alias("phone"), identifiers[1].alias("email"))

    hashed = lambda i, kind: F.when(F.length(F.get("f", i)) > 0, F.concat(F.lit(kind), F.get("f", i)))
    size, fields = F.size("f"), F.col("f")
    rows = of(crm_lines, "crm", _unquoted(), size == CRM_WIDTH, _raw_identifiers(fields, CRM_PHONE, 6))
    rows = rows.union(of(payment_lines, "payments", F.col("line"), size >= 5, _raw_identifiers(fields, 3, 4)))
    rows = rows.union(of(member_lines, "members", _unquoted(), size >= 2, (hashed(0, "p"), hashed(1, "e"))))
    return rows.where(F.coalesce("phone", "email").isNotNull()).distinct()


def unified_customers(crm_lines: DataFrame, payment_lines: DataFrame, member_lines: DataFrame) -> DataFrame:
    """Every phone and email with the person it belongs to, and the sources that know it.

    Identifiers on one line belong to one person, and so do all that chains of lines connect. ``person_id`` is the
    person's smallest identifier.
    """
    checkpoint_root(crm_lines.sparkSession)
    rows = line_identifiers(crm_lines, payment_lines, member_lines).checkpoint()
    links = rows.select(F.coalesce("phone", "email").alias("a"), F.coalesce("email", "phone").alias("b")).distinct()
    known = rows.select("source", F.explode(F.array("phone", "email")).alias("identifier")).where(F.col("identifier").isNotNull())
    flags = [F.max((F.col("source") == s).cast("int")).alias(f"in_{s}") for s in ("crm", "payments", "members")]
    people = connected_components(links).select(F.col("id").alias("identifier"), F.col("component").alias("person_id"))
    return known.groupBy("identifier").agg(*flags).join(people, "identifier").select(
        "identifier", "person_id", "in_crm", "in_payments", "in_members")
