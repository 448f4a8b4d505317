"""Jobs over the captured tables against their reference SQL, run in DuckDB."""

import datetime
import math
import os

import duckdb
import pytest

from landfall.plans import jobs

CASES = {
    "archive_plan": (jobs.archive_plan, jobs.ARCHIVE_PLAN_SQL),
    "archive_conflicts": (jobs.archive_conflicts, jobs.ARCHIVE_CONFLICTS_SQL),
    "archive_resume_plan": (jobs.archive_resume_plan, jobs.ARCHIVE_RESUME_PLAN_SQL),
    "message_redeliveries": (jobs.message_redeliveries, jobs.MESSAGE_REDELIVERIES_SQL),
    "sales_csv_rejects": (jobs.sales_csv_rejects, jobs.SALES_CSV_REJECTS_SQL),
    "late_file_report": (jobs.late_file_report, jobs.LATE_FILE_REPORT_SQL),
    "word_count": (jobs.word_counts, jobs.WORD_COUNT_SQL),
}


def _plain(v):
    if hasattr(v, "asDict"):
        return _plain(v.asDict())
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted(repr([_plain(x) for x in r]) for r in rows)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in os.listdir(sf001):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{sf001}/{name}'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    expected = duck.execute(sql).fetchall()
    assert _bag(df.collect()) == _bag(expected)


def test_reconciliation_adds_up(spark, sf001):
    rec = jobs.load_reconciliation(spark, sf001).collect()
    assert all(r.loaded + r.rejected == r.lines for r in rec)
    parsed = jobs.parse_orders_lenient(spark, sf001)
    landing = {r.file_id for r in rec}
    accepted = parsed.where("error is null").where(parsed.file_id.isin(list(landing))).count()
    assert sum(r.loaded for r in rec) == accepted


def test_dead_letters_add_up(spark, sf001):
    outcomes = jobs.compressed_load_outcomes(spark, sf001)
    total = outcomes.count()
    loaded = outcomes.where("stage is null").count()
    assert jobs.dead_letter_rows(spark, sf001).count() == total - loaded
    summary = jobs.dead_letter_summary(spark, sf001).collect()
    assert sum(r.rows for r in summary) == total - loaded
    by_source = jobs.dead_letter_by_source(spark, sf001).collect()
    assert sum(r.rows for r in by_source) == total - loaded


def test_payload_round_trips(spark, sf001):
    (audit,) = jobs.audit_payloads(spark, sf001).collect()
    assert audit.mismatches == 0 and audit.checked > 0
    (trip,) = jobs.message_payload_roundtrip(spark, sf001).collect()
    assert trip.mismatches == 0 and trip.checked > 0


def test_schema_compatibility_adds_up(spark, sf001):
    parsed = jobs.parsed_records(spark, sf001).count()
    rows = {r.schema_id: r for r in jobs.schema_compatibility(spark, sf001).collect()}
    assert len(rows) == 9
    for r in rows.values():
        if r.error is None:
            assert r.passing + r.failing == parsed
    assert rows[6].passing == parsed and rows[7].passing == 0


def test_encodings_obey_their_laws(spark, sf001):
    import gzip

    from landfall.functions import codec

    texts = {r.doc_id: r.text for r in jobs.documents(spark, sf001).collect()}
    for r in jobs.compress_gzip(spark, sf001).collect():
        if texts[r.doc_id] is None:
            assert r.payload is None
            continue
        assert r.payload[0] == 0xBF and gzip.decompress(bytes(r.payload[1:])) == texts[r.doc_id].encode()
    for r in jobs.compress_huffman(spark, sf001).collect():
        t = texts[r.doc_id]
        if t:
            assert 0xA0 <= r.payload[0] <= 0xAF and r.payload_bytes == len(r.payload)
            assert codec.decode(bytes(r.payload))[1] == t
    for r in jobs.compress_five_bit(spark, sf001).collect():
        t = texts[r.doc_id]
        if t is not None:
            assert codec.decode(bytes(r.payload)) == ("five_bit", t, None)
    for r in jobs.compress_payloads(spark, sf001).collect():
        t = texts[r.doc_id]
        if t is not None:
            assert codec.decode(bytes(r.payload))[1] == t
            assert r.payload_bytes <= r.text_bytes == len(t.encode())
            assert r.scheme == (codec.scheme_of(bytes(r.payload)) if r.payload else "raw")
