"""Each job with a plain-SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from strata.plans import contact, history, landing, restatement, result_sql, rules, sales, status_moves
from tests.conftest import data_dir, duck, rows

JOBS = {
    "contact_daily_run": contact.contact_daily_run,
    "contact_full_refresh": contact.contact_full_refresh,
    "stream_rule_metrics": contact.stream_rule_metrics,
    "expect_warn": rules.expect_warn,
    "expect_all_warn": rules.expect_all_warn,
    "expect_fail": rules.expect_fail,
    "rule_scorecard": rules.rule_scorecard,
    "sales_silver_rule_report": sales.sales_silver_rule_report,
    "layer_row_counts": sales.layer_row_counts,
    "sales_daily_run": sales.sales_daily_run,
    "selected_refresh": sales.selected_refresh,
    "csv_schema_evolution": landing.csv_schema_evolution,
    "null_counts": sales.null_counts,
    "landing_resends": landing.landing_resends,
    "late_arrivals": sales.late_arrivals,
    "orphan_sales_customers": history.orphan_sales_customers,
    "status_transitions": status_moves.status_transitions,
}


# Jobs whose output also holds run-time stamps: compared on the columns the SQL states.
PARTIAL = {
    "sales_rejects": (sales.sales_rejects, ["record_id", "rejection_reason"]),
    "sales_silver_table": (sales.sales_silver_table, ["record_id", "customer_id", "email_valid", "country_valid"]),
    "contact_bronze_stream": (contact.contact_bronze_stream, ["source_seq"]),
    "contact_silver_stream": (contact.contact_silver_stream,
                              ["source_seq", "customer_id", "first_name", "last_name", "email", "phone", "status"]),
    "contact_quarantine_stream": (contact.contact_quarantine_stream, ["source_seq"]),
    "contact_state_report": (contact.contact_state_report,
                             ["state", "status", "customer_count", "unique_customers"]),
    "scd1_apply": (history.customer_current,
                   ["customer_id", "customer_name", "email", "country", "city", "record_id"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PARTIAL))
def test_matches_sql_on_stated_columns(spark, name, scale):
    folder = os.path.join(data_dir(), scale)
    job, cols = PARTIAL[name]
    expected = sorted(duck(folder).sql(result_sql(name)).fetchall(), key=repr)
    assert rows(job(spark, folder).select(*cols)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_country_sales_within_float_tolerance(spark, scale):
    folder = os.path.join(data_dir(), scale)
    expected = {r[0]: r[1:] for r in duck(folder).sql(result_sql("sales_country_sales")).fetchall()}
    got = {r[0]: tuple(r[1:]) for r in sales.sales_country_sales(spark, folder).collect()}
    assert set(got) == set(expected)
    for country, values in got.items():
        assert values == pytest.approx(expected[country], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_sales_within_float_tolerance(spark, scale):
    folder = os.path.join(data_dir(), scale)
    expected = {r[:4]: r[4:] for r in duck(folder).sql(result_sql("restated_country_sales")).fetchall()}
    got = {tuple(r[:4]): tuple(r[4:]) for r in restatement.restated_country_sales(spark, folder).collect()}
    assert set(got) == set(expected) and len(got) > 8
    for group, values in got.items():
        assert values == pytest.approx(expected[group], rel=1e-9, abs=1e-6)
