import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import matches_whole
from strata.functions.patterns import EMAIL_PATTERN
from strata.operators.quality import (
    ExpectationFailed,
    Rule,
    SchemaMismatch,
    apply_rules,
    check_schema,
    fail_fast,
    null_counts,
    observed_metrics,
    raise_on_failure,
    rejects_with_reason,
    rule_counts,
)


def test_email_pattern_whole_string(spark):
    # made-up addresses for the test
    cases = [
        ("a@b.co", True), ("A.B+c@x-y.example.org", True), ("a@nodot", False),
        ("a@b.c", False), ("a@@b.com", False), ("a at b.com", False), ("a@b.com\n", False),
        ("a@b.com\t", False), (" a@b.com", False), ("a@b.c|", False), ("ä@b.com", False),
        ("", False), (None, None),
    ]
    df = spark.createDataFrame(cases, "email string, expected boolean")
    got = df.select(matches_whole("email", EMAIL_PATTERN).alias("m"), "expected").collect()
    assert [r.m for r in got] == [r.expected for r in got]


def test_null_violates_and_counts(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (5.0,)], "sales_amount double")
    r = Rule("positive_sales", "sales_amount >= 0", "warn")
    assert rule_counts(df, [r]).collect()[0].asDict() == {
        "rule": "positive_sales", "action": "warn", "passed": 2, "failed": 2}


def test_apply_rules_counts_before_dropping(spark):
    df = spark.createDataFrame([(1, "x"), (None, "x"), (2, None), (None, None)], "k int, c string")
    rules = [Rule("has_k", "k IS NOT NULL", "drop"), Rule("has_c", "c IS NOT NULL", "drop"),
             Rule("k_small", "k < 2", "warn")]
    kept, obs = apply_rules(df, rules)
    assert kept.count() == 1
    assert observed_metrics(obs, rules) == [
        ("has_k", "drop", 2, 2), ("has_c", "drop", 2, 2), ("k_small", "warn", 1, 3)]


def test_fail_rule_raises_with_counts(spark):
    df = spark.createDataFrame([("a@b.co",), ("bad",)], "email string")
    rule = Rule("valid_email_format", matches_whole("email", EMAIL_PATTERN), "fail")
    kept, obs = apply_rules(df, [rule])
    kept.write.format("noop").mode("overwrite").save()
    with pytest.raises(ExpectationFailed) as e:
        raise_on_failure("t", observed_metrics(obs, [rule]))
    assert e.value.metrics == [("valid_email_format", "fail", 1, 1)]


def test_fail_fast_aborts_job(spark):
    df = spark.createDataFrame([("ok",), ("bad",)], "v string")
    with pytest.raises(Exception, match="fail rule"):
        fail_fast(df, [Rule("is_ok", "v = 'ok'", "fail")]).collect()


def test_rejects_first_reason_and_null_flags(spark):
    df = spark.createDataFrame(
        [("e1", False, False), ("e2", False, True), ("e3", True, False), ("e4", None, True),
         ("e5", None, False), ("e6", True, True)],
        "id string, email_valid boolean, country_valid boolean")
    reasons = [("Invalid email", F.col("email_valid")), ("Invalid country", F.col("country_valid"))]
    got = {r.id: r.rejection_reason for r in rejects_with_reason(df, reasons).collect()}
    assert got == {"e1": "Invalid email", "e2": "Invalid email", "e3": "Invalid country",
                   "e5": "Invalid country"}
    got = {r.id: r.rejection_reason for r in rejects_with_reason(df, reasons, complete=True).collect()}
    assert got["e4"] == "Invalid email" and got["e5"] == "Invalid email" and "e6" not in got


def test_null_counts(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    assert {r.column_name: r.null_count for r in null_counts(df).collect()} == {"a": 1, "b": 2}


def test_check_schema_names_then_types(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    want = T.StructType([T.StructField("b", T.StringType()), T.StructField("a", T.IntegerType())])
    assert check_schema(df, want).columns == ["b", "a"]
    with pytest.raises(SchemaMismatch, match="missing"):
        check_schema(df.drop("a"), want)
    with pytest.raises(SchemaMismatch, match="wrong types"):
        check_schema(df.withColumn("a", F.col("a").cast("string")), want)


def test_empty_input_keeps_schema_and_zero_counts(spark):
    df = spark.createDataFrame([], "k int")
    rules = [Rule("has_k", "k IS NOT NULL", "drop")]
    kept, obs = apply_rules(df, rules)
    assert kept.collect() == [] and kept.columns == ["k"]
    assert observed_metrics(obs, rules) == [("has_k", "drop", 0, 0)]


def test_sales_schema_contract(spark):
    import os

    from strata.plans import sales
    from tests.conftest import data_dir

    got = {r.column_name: r.conforms for r in
           sales.schema_contract(spark, os.path.join(data_dir(), "sf0.001")).collect()}
    assert got == {f.name: True for f in sales.SALES_RECORD.fields}
