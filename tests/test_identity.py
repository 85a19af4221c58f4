import pytest

QUERIES = ["crm_tag_join", "crm_place_filter", "clean_crm", "crm_rejected_rows", "pseudonymize_payments",
           "payer_identity_matches", "daily_payer_match", "unmatched_payers", "identity_cardinality",
           "audience_overlap", "cross_file_duplicates", "distinct_payer_keys", "read_delimited_payments"]


def test_sha256_of_known_value(spark):
    from funnelkit.functions import sha256_hex
    got = spark.createDataFrame([("123",)], "v string").select(sha256_hex("v").alias("h")).first()["h"]
    assert got == "a665a45920422f9d417e4867efdc4fb8a04a1f3fff1fa07e998e86f7f7a27ae3"


def test_rejected_plus_accepted_equal_input(spark, sf):
    from funnelkit.operators import identity
    from funnelkit.session import read_table
    crm, tags = read_table(spark, sf, "crm_lines"), read_table(spark, sf, "tag_lines")
    rejected = identity.rejected_rows(crm, tags).count()
    accepted = identity.valid_crm(crm).count() + identity.valid_tags(tags).count()
    assert rejected + accepted == crm.count() + tags.count()


def test_sha256_of_gbk_bytes(spark):
    import hashlib
    from funnelkit.functions import sha256_hex
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    try:
        # Made-up names in Chinese script.
        values = ["123", "张三", "李四abc"]
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r["h"] for r in df.select(sha256_hex("v", "GBK").alias("h")).collect()]
        assert got == [hashlib.sha256(v.encode("gbk")).hexdigest() for v in values]
    finally:
        spark.conf.set("spark.sql.legacy.javaCharsets", "false")


def test_flagged_customers_only(spark):
    from funnelkit.operators.identity import valid_crm
    # Made-up export lines: 49 fields with a phone and a flag.
    line = lambda phone, flag: "\t".join(["c", phone, "", "", "", flag, *[""] * 43])
    rows = [("f", line("13800000001", "1")), ("f", line("13800000002", "0")), ("f", line('"13800000003"', '"1"')),
            ("f", line("13800000004", "")), ("f", line("138", "1"))]
    lines = spark.createDataFrame(rows, "path string, line string")
    assert {r["phone"] for r in valid_crm(lines, flagged_only=True).collect()} == {"13800000001", "13800000003"}
    assert valid_crm(lines).count() == 4
