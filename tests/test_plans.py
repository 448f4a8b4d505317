"""Plan shape: parsing stays in the JVM without shuffles; scans prune columns."""

from landfall.operators import orders, payloads, sales, schemas
from landfall.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_need_no_python_and_no_shuffle(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_json_lines.parquet")
    sales_lines = spark.read.parquet(f"{sf001}/sales_csv_lines.parquet")
    lenient = orders.parse_orders_lenient(lines)
    for df in (lenient, orders.parse_orders_strict(lines), orders.order_dialect_audit(lines),
               orders.render_orders(lenient), schemas.conform_fixed_schema(orders.project_order_columns(lenient)),
               sales.sales_line_totals(sales_lines)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "Exchange" not in plan


def test_raw_payloads_stay_in_the_jvm(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/order_messages.parquet")
    plan = _plan(payloads.decompress_payloads(messages))
    assert "ArrowEvalPython" in plan and "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.archive_plan(spark, sf001))
    assert "ReadSchema: struct<file_id:bigint,path:string>" in plan
