"""Jobs over a folder of captured ingestion tables.

Each job takes the folder that holds the service's captured inputs as Parquet
tables (``landing_files``, ``order_json_lines``, ``sales_csv_lines``,
``order_messages``, ``archived_files``, ``runtime_schemas``, ``documents``) and
returns a DataFrame.  ``order_json_lines`` and ``sales_csv_lines`` hold the
content of the landing bucket's files line by line, keyed by ``file_id``; the
jobs here treat them as what a load would read from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.rows import keep_rows, spread
from landfall.operators import archive, dead_letter, messages, orders, payloads, sales, schemas, words
from landfall.operators.schemas import parse_schema_file

# Bucket the captured landing objects were listed under.
LANDING_BUCKET = "gs://ingest-landing-demo/"
# Bucket-relative glob the order loads read.
ORDER_GLOB = "input_data/*.json"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One captured table of the folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def schema_text(spark: SparkSession, tables: str, schema_id: int) -> str:
    """Text of one schema file, read once at the start of a job."""
    rows = (table(spark, tables, "runtime_schemas").where(F.col("schema_id") == schema_id)
            .select("schema_json").collect())
    if not rows:
        raise FileNotFoundError(f"no schema file with id {schema_id}")
    return rows[0][0]


def order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the order files, one row per (file_id, line_no): the table holds no copies."""
    return spread(table(spark, tables, "order_json_lines"))


def manifest_files(spark: SparkSession, tables: str, glob: str = ORDER_GLOB,
                   bucket: str = LANDING_BUCKET) -> DataFrame:
    """Landing objects matching a bucket-relative glob (``*`` does not cross ``/``)."""
    landing = table(spark, tables, "landing_files")
    return landing.where(archive.matches_glob(F.col("path"), bucket, glob))


# ---------------------------------------------------------------- sales


def sales_line_totals(spark: SparkSession, tables: str) -> DataFrame:
    """``product,total,detail`` text or the reason, for every sales CSV line."""
    lines = spread(table(spark, tables, "sales_csv_lines").select("file_id", "line_no", "line"))
    return sales.sales_line_totals(lines)


def sales_csv_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected sales lines with their file's path and the reason."""
    lines = table(spark, tables, "sales_csv_lines").select("file_id", "line_no", "line")
    files = table(spark, tables, "landing_files").select("file_id", "path")
    rejects = sales.sales_csv_rejects(lines)
    return rejects.join(files, "file_id").select("path", "line_no", "line", "reason")


def sales_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Units sold and revenue per product and day."""
    return sales.sales_daily_revenue(spread(table(spark, tables, "sales_csv_lines").select("line")))


SALES_CSV_REJECTS_SQL = r"""
WITH l AS (
  SELECT file_id, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM sales_csv_lines
), c AS (
  SELECT *, CASE
      WHEN len(f) < 5 THEN 'too_few_fields'
      WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+')
           OR TRY_CAST(f[3] AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_quantity'
      WHEN NOT regexp_full_match(f[4],
           '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*')
           THEN 'bad_price'
    END AS reason
  FROM l
)
SELECT p.path, c.line_no, c.line, c.reason
FROM c JOIN landing_files p USING (file_id)
WHERE c.reason IS NOT NULL
"""


# ---------------------------------------------------------------- orders from files


def parse_orders_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Every order-file line parsed leniently, with its error."""
    return orders.parse_orders_lenient(order_lines(spark, tables)).drop("line")


def project_order_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted order-file lines under the table's column names, types kept."""
    parsed = orders.parse_orders_lenient(order_lines(spark, tables))
    return orders.project_order_columns(keep_rows(parsed, F.col("error").isNull())).drop("line")


def conform_fixed_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted order-file lines cast to the order table's six string columns."""
    return schemas.conform_fixed_schema(project_order_columns(spark, tables))


def render_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted order-file lines rendered as readable record text."""
    parsed = orders.parse_orders_lenient(order_lines(spark, tables))
    return orders.render_orders(keep_rows(parsed, F.col("error").isNull())).drop("line")


def order_dialect_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Which dialect's parser accepts each order-file line."""
    return orders.order_dialect_audit(order_lines(spark, tables))


def load_reconciliation(spark: SparkSession, tables: str, glob: str = ORDER_GLOB) -> DataFrame:
    """Per file a glob load reads: its lines, the rows it loads and the lines it rejects."""
    files = manifest_files(spark, tables, glob).select("file_id", "path")
    lines = order_lines(spark, tables).select("file_id", "line").join(files, "file_id", "left_semi")
    parsed = orders.parse_orders_lenient(lines)
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("error").isNull()).alias("loaded"))
    return (files.join(per_file, "file_id", "left")
            .select("file_id", "path",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(F.col("loaded"), F.lit(0)).cast("long").alias("loaded"))
            .withColumn("rejected", F.col("lines") - F.col("loaded")))


# ---------------------------------------------------------------- messages


def messages_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every captured delivery, spread over the cores for decoding."""
    return spread(table(spark, tables, "order_messages"))


def decompress_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivery's payload decoded by its first byte, or why it cannot be."""
    dec = payloads.decompress_payloads(messages_table(spark, tables).select(
        "message_id", "delivery_attempt", "payload"))
    return dec.drop("payload")


def split_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Record lines of every decodable delivery, with their position."""
    dec = decompress_payloads(spark, tables)
    good = keep_rows(dec, F.col("error").isNull() & F.col("text").isNotNull())
    return messages.split_messages(good.select("message_id", "delivery_attempt", "text"))


def parse_orders_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Every record line of every decodable delivery, parsed strictly."""
    lines = split_messages(spark, tables)
    return orders.parse_orders_strict(lines).select(
        "message_id", "pos", *orders.TABLE_COLUMNS, "error")


def parsed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Strictly parsed records that passed."""
    return keep_rows(parse_orders_strict(spark, tables), F.col("error").isNull())


def runtime_schema_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Declared columns of every schema file, or why a file cannot be read."""
    return schemas.runtime_schema_catalog(table(spark, tables, "runtime_schemas"))


def schema_compatibility(spark: SparkSession, tables: str) -> DataFrame:
    """How many parsed records each schema file would accept."""
    files = [(r[0], r[1]) for r in table(spark, tables, "runtime_schemas")
             .select("schema_id", "schema_json").collect()]
    return schemas.schema_compatibility(parsed_records(spark, tables), files)


def compressed_load_outcomes(spark: SparkSession, tables: str, schema_id: int = 1) -> DataFrame:
    """Outcome of every delivery and line under the compressed-message load."""
    schema = parse_schema_file(schema_text(spark, tables, schema_id))
    return dead_letter.message_outcomes(messages_table(spark, tables), decode=True, schema=schema)


def dead_letter_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Dead-letter rows of the compressed-message load over all deliveries."""
    return dead_letter.dead_letter_rows(compressed_load_outcomes(spark, tables))


def text_messages_dead_letter(spark: SparkSession, tables: str) -> DataFrame:
    """Dead-letter rows of the text-message load over all deliveries."""
    outcomes = dead_letter.message_outcomes(messages_table(spark, tables), decode=False, schema=None)
    return dead_letter.dead_letter_rows(outcomes)


def dead_letter_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Dead letters of the compressed-message load per failing stage."""
    return dead_letter.dead_letter_summary(compressed_load_outcomes(spark, tables))


def dead_letter_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Dead letters of the compressed-message load per sending source."""
    return dead_letter.dead_letter_by_source(compressed_load_outcomes(spark, tables))


def message_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Message ids delivered more than once, and whether their bodies agree.

    Deliveries are counted without their bodies first.  Only the bodies of ids
    that came more than once are then compared, through their smallest and
    largest value, which Spark combines inside each task.
    """
    m = table(spark, tables, "order_messages")
    repeated = m.groupBy(F.col("message_id").alias("id")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("delivery_attempt").alias("max_attempt")).where("deliveries > 1")
    bodies = m.select("message_id", "payload").join(repeated, F.col("message_id").eqNullSafe(F.col("id")))
    return (bodies.groupBy("message_id", "deliveries", "max_attempt").agg(
        F.count_if(F.col("payload").isNull()).alias("__nulls"),
        F.min("payload").alias("__low"),
        F.max("payload").alias("__high"))
        .select("message_id", "deliveries", "max_attempt",
                ((F.col("__nulls") == F.col("deliveries"))
                 | ((F.col("__nulls") == 0) & (F.col("__low") == F.col("__high")))).alias("same_payload")))


MESSAGE_REDELIVERIES_SQL = """
SELECT message_id, count(*) AS deliveries, max(delivery_attempt) AS max_attempt,
       count(DISTINCT payload) + (count(*) FILTER (WHERE payload IS NULL) > 0)::INT = 1 AS same_payload
FROM order_messages
GROUP BY message_id
HAVING count(*) > 1
"""


def payload_scheme_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries, stored bytes, decoded bytes and errors per payload scheme."""
    return payloads.payload_scheme_summary(messages_table(spark, tables))


def message_payload_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Re-encode every decodable payload with the shortest scheme and check it decodes back."""
    return payloads.message_payload_roundtrip(messages_table(spark, tables))


# ---------------------------------------------------------------- text columns


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """Document texts, spread over the cores for coding and tokenising."""
    return spread(table(spark, tables, "documents").select("doc_id", "text"))


def compress_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Every document text in its shortest payload encoding."""
    return payloads.compress_payloads(documents(spark, tables)).select(
        "doc_id", "scheme", "payload", "text_bytes", "payload_bytes")


def compress_five_bit(spark: SparkSession, tables: str) -> DataFrame:
    """Every document text in the five-bit encoding."""
    d = documents(spark, tables)
    return d.select("doc_id", payloads.encode_payload(F.col("text"), "five_bit").alias("payload"))


def compress_huffman(spark: SparkSession, tables: str) -> DataFrame:
    """Every document text in the Huffman encoding."""
    d = documents(spark, tables)
    enc = d.select("doc_id", payloads.encode_payload(F.col("text"), "huffman").alias("payload"))
    return enc.withColumn("payload_bytes", F.octet_length("payload").cast("long"))


def compress_gzip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document text as a marker byte and a gzip stream."""
    d = documents(spark, tables)
    return d.select("doc_id", payloads.encode_payload(F.col("text"), "gzip").alias("payload"))


def audit_payloads(spark: SparkSession, tables: str, mode: str = "report") -> DataFrame:
    """Check that every document text survives compression and decompression."""
    return payloads.audit_payloads(documents(spark, tables), "text", mode)


def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every word over all document texts."""
    return words.word_count(documents(spark, tables))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[^\p{L}]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
"""


# ---------------------------------------------------------------- archive reports


def archive_plan(spark: SparkSession, tables: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Archive name of every landing object, or refusal."""
    landing = table(spark, tables, "landing_files").select("file_id", "path")
    return archive.archive_plan(landing, bucket).select("file_id", "source", "target", "target_uri",
                                                        "refused")


ARCHIVE_PLAN_SQL = """
WITH s AS (
  SELECT file_id,
         CASE WHEN starts_with(path, 'gs://ingest-landing-demo/')
              THEN substr(path, length('gs://ingest-landing-demo/') + 1) ELSE path END AS source
  FROM landing_files
), t AS (
  SELECT file_id, source, strpos(source, 'input_data') AS hit FROM s
)
SELECT file_id, source,
       CASE WHEN hit > 0 THEN substr(source, 1, hit - 1) || 'archive' || substr(source, hit + 10) END AS target,
       CASE WHEN hit > 0 THEN 'gs://ingest-landing-demo/' || substr(source, 1, hit - 1) || 'archive'
                             || substr(source, hit + 10) END AS target_uri,
       hit = 0 AS refused
FROM t
"""


def archive_resume_plan(spark: SparkSession, tables: str, glob: str = ORDER_GLOB,
                        bucket: str = LANDING_BUCKET) -> DataFrame:
    """What is left to do for every file of an archive run that was cut off."""
    files = manifest_files(spark, tables, glob, bucket).select("file_id", "path")
    return archive.archive_resume_plan(files, table(spark, tables, "bucket_inventory"), bucket).drop("path")


ARCHIVE_RESUME_PLAN_SQL = r"""
WITH now AS (
  SELECT * FROM bucket_inventory QUALIFY row_number() OVER (PARTITION BY path ORDER BY generation DESC) = 1
), m AS (
  SELECT file_id, path AS source_uri,
         regexp_replace(path, '^(gs://ingest-landing-demo/)input_data', '\1archive') AS target_uri
  FROM landing_files
  WHERE regexp_full_match(path, 'gs://ingest-landing-demo/input_data/[^/]*\.json')
)
SELECT file_id, source_uri, target_uri,
       CASE WHEN s.path IS NULL AND t.path IS NULL THEN 'missing'
            WHEN s.path IS NULL THEN 'none'
            WHEN t.path IS NULL THEN 'move'
            WHEN s.size_bytes = t.size_bytes AND s.md5_hex = t.md5_hex THEN 'delete_source'
            ELSE 'conflict' END AS action
FROM m LEFT JOIN now s ON s.path = source_uri LEFT JOIN now t ON t.path = target_uri
"""


def archive_conflicts(spark: SparkSession, tables: str, glob: str = ORDER_GLOB,
                      bucket: str = LANDING_BUCKET) -> DataFrame:
    """Manifest files whose archive target already exists, and whether sizes agree."""
    manifest = manifest_files(spark, tables, glob, bucket).select(
        "path", F.col("size_bytes").alias("length"))
    archived = table(spark, tables, "archived_files").select("path", "size_bytes")
    return archive.archive_conflicts(manifest, archived, bucket)


ARCHIVE_CONFLICTS_SQL = """
WITH m AS (
  SELECT path, size_bytes,
         substr(path, length('gs://ingest-landing-demo/') + 1) AS source
  FROM landing_files
  WHERE regexp_full_match(path, 'gs://ingest-landing-demo/input_data/[^/]*\\.json')
), t AS (
  SELECT path, size_bytes,
         'gs://ingest-landing-demo/' || substr(source, 1, strpos(source, 'input_data') - 1) || 'archive'
           || substr(source, strpos(source, 'input_data') + 10) AS target_uri
  FROM m
)
SELECT t.path AS source_uri, t.target_uri, t.size_bytes AS source_bytes, a.size_bytes AS target_bytes,
       t.size_bytes = a.size_bytes AS same_size
FROM t JOIN archived_files a ON a.path = t.target_uri
"""


def late_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files per UTC day of arrival, with how many seconds before it they were written.

    Old files on a day with many arrivals are late drops; a day without young ones
    points to a stalled load.  The median is exact.
    """
    arrived = F.unix_micros("created_at")
    ages = table(spark, tables, "landing_files").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(arrived / 86_400_000_000).cast("int")).alias("arrival_date"),
        ((arrived - F.unix_micros("file_mtime")) / 1e6).alias("age"))
    return ages.groupBy("arrival_date").agg(F.count("*").alias("files"), F.min("age").alias("min_age"),
                                            F.median("age").alias("median_age"), F.max("age").alias("max_age"))


LATE_FILE_REPORT_SQL = """
SELECT CAST(created_at AS DATE) AS arrival_date, count(*) AS files, min(age) AS min_age, median(age) AS median_age, max(age) AS max_age
FROM (SELECT created_at, (epoch_us(created_at) - epoch_us(file_mtime)) / 1e6 AS age FROM landing_files)
GROUP BY 1
"""
