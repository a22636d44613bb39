"""Bronze behaviour on hand-made sales rows: padded keys, empty strings, odd characters (names and addresses are made up for the test)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quality import null_counts
from strata.plans import sales
from strata.session import run_folder
from strata.sinks import layout

ROWS = [
    ("C7 ", "  Željka\tNovak", "z.novak@example.net", "de", "", "Ring 4, \"Hof\"", -2.75, 0),
    ("C8", None, "", "FR", "Lyon ", None, None, 7),
    ("C7", "Željka Novak", None, None, "Köln", "a\nb", 19.999, None),
    (" ", "", "x|y@@example.net", "", None, "", 0.0, -1),
    (None, "Œuvre", None, "ZZ", "Nice", "\\", 1e12, 2),
    (None, None, None, None, None, None, None, None),
]


@pytest.fixture
def records(spark):
    return spark.createDataFrame(ROWS, sales.SALES_RECORD)


def test_csv_round_trip_keeps_rows_and_types(spark, records):
    path = f"{run_folder(spark, 'test-bronze')}/csv"
    layout.csv_write(records, path)
    back = layout.csv_read(spark, path, sales.SALES_RECORD)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)


def test_record_schema(records):
    assert records.columns == ["customer_id", "customer_name", "email", "country", "city", "address",
                               "sales_amount", "quantity"]
    assert records.schema["sales_amount"].dataType == T.DoubleType()
    assert records.schema["quantity"].dataType == T.IntegerType()


def test_audit_columns_and_rules(records):
    src = records.withColumn("source_file_name", F.lit("inline"))
    b = sales.bronze(src)
    assert b.schema["ingestion_timestamp"].dataType == T.TimestampType()
    assert b.schema["load_date"].dataType == T.DateType()
    assert b.count() == 3
    assert b.filter(F.col("load_date").isNull() | F.col("customer_id").isNull()
                    | F.col("country").isNull()).count() == 0


def test_null_detection(records):
    counts = {r.column_name: r.null_count for r in null_counts(records).collect()}
    assert counts["customer_id"] == 2 and counts["country"] == 2 and counts["email"] == 3
