import csv
import datetime as dt
import io

import pytest

from strata.sources.landed_csv import SchemaConflict, evolved_schema, merge_schema, parse

# Made-up CSV files for the test: a reordered header with a new column, CRLF
# endings, a missing final line break, doubled quotes and a truncated record.
FILES = [
    ("/in/2024/a.csv", dt.datetime(2024, 1, 1),
     "customer_id,customer_name,sales_amount,quantity\nC1,Ann,1.5,2\nC2,\"Smith, Bob\",,3\n"),
    ("/in/2024/b.csv", dt.datetime(2024, 2, 1),
     "customer_id,quantity,segment,customer_name,sales_amount\r\nC3,4,retail,\"\"\"Al\"\", Jr.\",2.25\r\nC4,x,online,Dee,7"),
    ("/in/2024/c.csv", dt.datetime(2024, 3, 1),
     "customer_id,customer_name,sales_amount,quantity\nC5,Eve,3.0,1\nC6,Fay"),
]


def test_schema_grows_by_first_appearance(spark):
    files = spark.createDataFrame(FILES, "file_path string, landed_at timestamp, content string")
    got = [(r.column_name, r.data_type, r.position, r.first_file)
           for r in evolved_schema(files).orderBy("position").collect()]
    assert got == [
        ("customer_id", "STRING", 1, "/in/2024/a.csv"),
        ("customer_name", "STRING", 2, "/in/2024/a.csv"),
        ("sales_amount", "DOUBLE", 3, "/in/2024/a.csv"),
        ("quantity", "INT", 4, "/in/2024/a.csv"),
        ("segment", "STRING", 5, "/in/2024/b.csv"),
    ]


def test_parse_matches_python_csv(spark):
    files = spark.createDataFrame(FILES, "file_path string, landed_at timestamp, content string")
    got = {r.customer_id: r for r in parse(files).collect()}
    expected = {}
    for path, _, text in FILES:
        recs = list(csv.reader(io.StringIO(text, newline="")))
        for rec in recs[1:]:
            expected[rec[0]] = (dict(zip(recs[0], rec)), len(rec) == len(recs[0]))
    assert set(got) == set(expected)
    for key, (fields, whole) in expected.items():
        row = got[key]
        assert (row._corrupt_record is None) == whole
        if whole:
            assert row.customer_name == (fields["customer_name"] or None)
            assert row.segment == (fields.get("segment") or None)
    assert got["C2"].sales_amount is None and got["C2"].quantity == 3
    assert got["C3"].customer_name == '"Al", Jr.' and got["C3"].sales_amount == 2.25
    assert got["C4"].quantity is None  # not a number
    assert got["C1"].segment is None  # older file, newer column


def test_merge_schema_adds_and_rejects_conflicts():
    stored = [("a", "STRING"), ("b", "INT")]
    assert merge_schema(stored, [("b", "INT"), ("c", "DOUBLE")]) == stored + [("c", "DOUBLE")]
    with pytest.raises(SchemaConflict):
        merge_schema(stored, [("b", "DOUBLE")])


def test_csv_folder_stream_grows_schema_across_runs(spark, tmp_path):
    from strata.plans.landing import CsvIngest
    from strata.session import run_folder
    from strata.sinks.store import TableStore
    from strata.sources.landed_csv import stream_landed_folder

    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up sales files for the test.
    (folder / "a.csv").write_text("customer_id,sales_amount,quantity\nC1,1.5,2\nC2,,3\n")
    ingest = CsvIngest(spark, TableStore.create(spark, run_folder(spark, "test-csv")))
    ingest.run(stream_landed_folder(spark, str(folder)))
    assert [c for c, _ in ingest.columns()] == ["customer_id", "sales_amount", "quantity"]
    (folder / "b.csv").write_text("quantity,customer_id,segment,sales_amount\r\n4,C3,retail,2.25\r\n")
    ingest.run(stream_landed_folder(spark, str(folder)))
    assert [c for c, _ in ingest.columns()] == ["customer_id", "sales_amount", "quantity", "segment"]
    got = {r.customer_id: (r.sales_amount, r.quantity, r.segment) for r in ingest.read().collect()}
    assert got == {"C1": (1.5, 2, None), "C2": (None, 3, None), "C3": (2.25, 4, "retail")}
    # A third run with no new file adds nothing.
    ingest.run(stream_landed_folder(spark, str(folder)))
    assert ingest.read().count() == 3


def test_csv_ingest_fails_on_type_conflict(spark, tmp_path):
    from strata.plans.landing import CsvIngest
    from strata.session import run_folder
    from strata.sinks.store import TableStore
    from strata.sources.landed_csv import stream_landed_folder

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("customer_id,quantity\nC1,2\n")
    store = TableStore.create(spark, run_folder(spark, "test-csv"))
    CsvIngest(spark, store).run(stream_landed_folder(spark, str(folder)))
    (folder / "b.csv").write_text("customer_id,quantity\nC2,2.5\n")
    with pytest.raises(Exception, match="quantity"):
        CsvIngest(spark, store, types={"quantity": "DOUBLE"}).run(stream_landed_folder(spark, str(folder)))
    # The stored column list is unchanged.
    assert CsvIngest(spark, store).columns() == [("customer_id", "STRING"), ("quantity", "INT")]


def test_quoted_line_breaks_and_open_quotes(spark):
    # Made-up files for the test: line breaks, commas and doubled quotes inside quotes, blank lines, an open quote at the end.
    texts = ['a,b,c\n1,"x\ny, ""z""\r\n",3\n\n,,\r\n"",5" tall,"q"\n7,8\n', 'c,"a",d\r\n"line\r\n\r\nbreak",2,\r\n3,4,5,6\r\n', "a,b\n1,2\n3,\"open\n4,5\n", "a\n", ""]
    files = spark.createDataFrame([(f"f{k}", dt.datetime(2024, 1, k + 1), t) for k, t in enumerate(texts)], "file_path string, landed_at timestamp, content string")
    got = parse(files)
    assert got.columns[:4] == ["a", "b", "c", "d"]
    found = [(r.file_path, r.a, r.b, r.c, r.d) for r in got.where("_corrupt_record IS NULL").orderBy("file_path", "line_number").collect()]
    want = []
    for k, t in enumerate(texts):
        header, *rest = [r for r in csv.reader(io.StringIO(t, newline="")) if r] or [[]]
        for r in rest:
            if len(r) == len(header) and not any("open" in x for x in r):
                want.append((f"f{k}", *(dict(zip(header, r)).get(c) or None for c in "abcd")))
    assert found == want and len(found) == 5
    assert [r[0] for r in got.where("_corrupt_record IS NOT NULL").orderBy("file_path").select("_corrupt_record").collect()] == ["7,8", "3,4,5,6", '3,"open\n4,5\n']


def test_landed_sales_reach_silver(spark, tmp_path):
    from strata.plans.landed_sales import LandedSales
    from strata.session import run_folder
    from strata.sinks.store import TableStore
    from strata.sources.landed_csv import stream_landed_folder

    head = "customer_id,customer_name,email,country,city,address,sales_amount,quantity"
    # Made-up sales files for the test.
    (tmp_path / "a.csv").write_text(f"{head}\nK1,Old,o@example.org,de,,,5,1\nK1, New ,n@example.org, de ,,,6,1\nK2,B,b@example.org,,,,1,1\nK3,C,c@example.org,fr,,,x,1\nK4,D,d@example.org,fr,,,1,1.5\n,E,e@example.org,us,,,1,1\n")
    flow = LandedSales(spark, TableStore.create(spark, run_folder(spark, "test-landed")), "bronze")
    flow.run(stream_landed_folder(spark, str(tmp_path)))
    silver, failure = flow.refresh_silver()
    assert failure is None
    assert [(r.customer_id, r.customer_name, r.country, r.sales_amount) for r in silver.collect()] == [("K1", "New", "DE", 6.0)]
    assert sorted(r.customer_id for r in flow.damaged().collect()) == ["K3", "K4"]
    assert {r.rule: (r.passed, r.failed) for r in flow.rule_counts().collect()} == {"valid_customer_id": (3, 1), "valid_country": (3, 1)}
    (tmp_path / "b.csv").write_text(f"{head},phone\nK5,F,nobody,us,,,1,1,5550000000\n")
    flow.run(stream_landed_folder(spark, str(tmp_path)))
    silver, failure = flow.refresh_silver()
    assert failure is not None and {r.customer_id for r in silver.collect()} == {"K1", "K5"}
    assert flow.store.read("silver_customer").count() == 1 and flow.read().count() == 3


def test_first_line_may_be_empty(spark):
    # Made-up files for the test.
    rows = [("f0", dt.datetime(2024, 1, 1), "\n\r\n\na,b\n1,2\n\n3,4\n"), ("f1", dt.datetime(2024, 1, 2), "\r\nb,c\r\n5,6"), ("f2", dt.datetime(2024, 1, 3), "\n\n")]
    files = spark.createDataFrame(rows, "file_path string, landed_at timestamp, content string")
    assert [r.column_name for r in evolved_schema(files).orderBy("position").collect()] == ["a", "b", "c"]
    got = parse(files).orderBy("file_path", "line_number").collect()
    assert [(r.file_path, r.a, r.b, r.c, r.line_number, r._corrupt_record) for r in got] == [
        ("f0", "1", "2", None, 1, None), ("f0", "3", "4", None, 3, None), ("f1", None, "5", "6", 1, None)]


def test_files_in_many_blocks_give_the_same_records(spark, tmp_path):
    from random import Random

    from strata.sources.landed_csv import read_landed_folder, records, split_records
    from strata.sources.large_csv import large_records

    # Made-up files for the test: quotes that span lines, doubled and stray quotes, empty lines, both line ends, one open quote.
    rnd, fields = Random(5), ['"a\nb"', '"x, ""y""\r\n\r\n"', '5" tall', '"q"tail', "", '""', '"\n\n\n,""\n"', "plain", '""""', "é"]
    for k in range(6):
        lines = ["", "h1,h2,\"h\n3\""][k % 2:] + [",".join(rnd.choices(fields, k=rnd.choice([3, 3, 3, 2]))) for _ in range(150)] + (['1,"open', "2,3,4"] if k == 3 else [])
        (tmp_path / f"f{k}.csv").write_bytes((["\n", "\r\n"][k % 2]).join(lines).encode() + (b"\n" if k % 3 else b""))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = large_records(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).selectExpr("_metadata.file_block_start").distinct().count() > 10
        seen = lambda df: sorted((r.file_path, r.line_number, r.header, r.fields, (r._corrupt_record or "").rstrip("\n")) for r in split_records(df).collect())
        got, want = seen(found), seen(records(read_landed_folder(spark, str(tmp_path))))
        assert got == want and len(got) > 700
        cut = split_records(large_records(spark, str(tmp_path), longest=12)).where("_corrupt_record is not null")
        assert cut.count() > 100 and cut.agg({"_corrupt_record": "max"}).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
