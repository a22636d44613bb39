import csv
import datetime as dt
import io
import re

import pytest
from conftest import data_dir

from strata.plans.landing import record_columns
from strata.plans.typed_landing import TypedLanding, typed_landing_run
from strata.session import run_folder
from strata.sinks.store import TableStore
from strata.sources.landed_csv import SchemaConflict, stream_landed_folder


def type_of(values):
    """The type that Python finds for all values of a column."""
    whole = [re.fullmatch(r"-?(0|[1-9]\d*)", v, re.ASCII) for v in values]
    if values and all(whole):
        most = max(abs(int(v) + (int(v) < 0)) for v in values)
        return "INT" if most < 2**31 else "BIGINT" if most < 2**63 else "STRING"
    if values and all(re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", v, re.ASCII) for v in values):
        return "DOUBLE"
    try:
        return "DATE" if values and all(re.fullmatch(r"\d{4}-\d\d-\d\d", v, re.ASCII) and dt.date.fromisoformat(v) for v in values) else "STRING"
    except ValueError:
        return "STRING"


def test_types_and_counts_of_all_landed_files(spark):
    folder = f"{data_dir()}/sf0.01"
    columns, n = {}, 0
    for (text,) in spark.read.parquet(f"{folder}/landing_files.parquet").select("content").collect():
        header, *rest = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        for name in header:
            columns.setdefault(name, [])
        for record in rest:
            if len(record) == len(header):
                n += 1
                for name, value in zip(header, record):
                    if value:
                        columns[name].append(value)
    want = sorted((c, type_of(v), len(v), n - len(v)) for c, v in columns.items())
    assert sorted(map(tuple, typed_landing_run(spark, folder).collect())) == want and n > 1000


def test_types_stay_between_runs(spark, tmp_path):
    # Made-up files for the test.
    (tmp_path / "a.csv").write_text("n,big,price,day,code,none,mixed\n1,3000000000,2,2024-02-29,007,,1\n-5,1,2.50,2023-01-01,1,,x\n1,2\n")
    flow = TypedLanding(spark, TableStore.create(spark, run_folder(spark, "test-typed")))
    flow.run(stream_landed_folder(spark, str(tmp_path), max_files_per_trigger=1))
    seen = lambda: [tuple(r) for r in flow.columns().orderBy("position").collect()]
    assert seen() == [("n", "INT", 1, 2, 0), ("big", "BIGINT", 2, 2, 0), ("price", "DOUBLE", 3, 2, 0), ("day", "DATE", 4, 2, 0),
                      ("code", "STRING", 5, 2, 0), ("none", "STRING", 6, 0, 2), ("mixed", "STRING", 7, 2, 0)]
    assert [r._corrupt_record for r in flow.damaged().collect()] == ["1,2"]

    # New columns come at the end, in the order of their files; whole numbers fit a DOUBLE.
    (tmp_path / "b.csv").write_text("extra,price,n,extra\n1,7,8,x\n")
    (tmp_path / "c.csv").write_text("late\n")
    flow.run(stream_landed_folder(spark, str(tmp_path), max_files_per_trigger=1))
    assert seen()[:3] == [("n", "INT", 1, 3, 0), ("big", "BIGINT", 2, 2, 1), ("price", "DOUBLE", 3, 3, 0)]
    assert seen()[7:] == [("extra", "INT", 8, 1, 2), ("late", "STRING", 9, 0, 3)]
    got = flow.read().orderBy("_file_path", "_line_number").collect()
    assert [(r.n, r.price, r.day, r.code, r.extra) for r in got] == [(1, 2.0, dt.date(2024, 2, 29), "007", None), (-5, 2.5, dt.date(2023, 1, 1), "1", None), (8, 7.0, None, None, 1)]
    flow.run(stream_landed_folder(spark, str(tmp_path)))
    assert flow.read().count() == 3

    # A value that doesn't fit fails the run and every later one; what was published stays.
    before = seen()
    (tmp_path / "d.csv").write_text("n,day\n2.5,2024-01-01\n")
    for _ in range(2):
        with pytest.raises(SchemaConflict, match="'n' is stored as INT"):
            flow.run(stream_landed_folder(spark, str(tmp_path)))
    assert seen() == before and flow.read().count() == 3


def test_stored_column_list_rejects_another_type(spark):
    # Made-up files for the test.
    files = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), "x,quantity\n")], "file_path string, landed_at timestamp, content string")
    later = spark.createDataFrame([("b", dt.datetime(2024, 1, 2), "y,x\n")], files.schema)
    store = TableStore.create(spark, run_folder(spark, "test-columns"))
    record_columns(store, files)
    want = [("x", "STRING", 1, "a"), ("quantity", "INT", 2, "a"), ("y", "STRING", 3, "b")]
    assert [tuple(r) for r in record_columns(store, later).orderBy("position").collect()] == want
    with pytest.raises(SchemaConflict):
        record_columns(store, files, {"quantity": "DOUBLE"})
    assert [tuple(r) for r in store.read("landed_columns").orderBy("position").collect()] == want
