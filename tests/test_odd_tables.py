"""The jobs over the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from landfall.plans import jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_every_line_is_loaded_or_dead_lettered(spark, odd):
    outcomes = jobs.compressed_load_outcomes(spark, odd)
    lines = jobs.split_messages(spark, odd).count()
    undecodable = jobs.decompress_payloads(spark, odd).where("error is not null or text is null").count()
    assert outcomes.count() == lines + undecodable
    summary = {r.stage: r.rows for r in jobs.dead_letter_summary(spark, odd).collect()}
    assert summary.get("decode", 0) == undecodable


def test_redeliveries_count_identical_rows(spark, odd):
    rows = jobs.message_redeliveries(spark, odd).collect()
    total = jobs.messages_table(spark, odd).count()
    ids = jobs.messages_table(spark, odd).select("message_id").distinct().count()
    assert sum(r.deliveries for r in rows) == total - (ids - len(rows))


def test_sales_lines_pass_or_fail_once(spark, odd):
    totals = jobs.sales_line_totals(spark, odd).collect()
    assert all((r.value is None) != (r.error is None) for r in totals)
    assert len(jobs.sales_csv_rejects(spark, odd).collect()) == sum(r.error is not None for r in totals)
