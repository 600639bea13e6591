"""Raw JSON-line uploads of the document store: split, parse, quarantine, number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.functions.jsondocs import is_json_object, parse_document
from topicweave.functions.text import lines, trim_ascii
from topicweave.session import output_dir, read_table


def batch_lines(batches: DataFrame, body_col: str = "body") -> DataFrame:
    """``batch_id, line_no, line``: the 1-based lines of every non-null body."""
    return batches.select("batch_id", F.posexplode(lines(body_col)).alias("pos", "line")).select(
        "batch_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def parse_lines(batches: DataFrame) -> DataFrame:
    """``batch_id, line_no, ok, name, age, tag, score, line`` for every non-blank line."""
    ls = batch_lines(batches).where(trim_ascii(F.col("line")) != "")
    ok = is_json_object(F.col("line"))
    doc = parse_document(F.col("line"))
    return ls.select(
        "batch_id",
        "line_no",
        ok.alias("ok"),
        *[F.when(ok, doc.getField(n)).alias(n) for n in ("name", "age", "tag", "score")],
        "line",
    )


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank upload line with ``ok`` and its parsed fields (null when not a JSON object)."""
    return parse_lines(read_table(spark, data_dir, "json_batches")).drop("line")


def ingest_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploads into a document table; lines that are not JSON objects go to quarantine.

    Both tables are written in one pass over the parsed lines (cached between
    the two writes) and the document table is returned.
    """
    parsed = parse_lines(read_table(spark, data_dir, "json_batches")).persist()
    try:
        docs_path = output_dir(spark, data_dir, "uploaded_documents")
        bad_path = output_dir(spark, data_dir, "upload_quarantine")
        parsed.where("ok").select("batch_id", "line_no", "name", "age", "tag", "score").write.mode(
            "overwrite"
        ).parquet(docs_path)
        parsed.where(~F.col("ok")).select("batch_id", "line_no", "line").write.mode("overwrite").parquet(bad_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(docs_path)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_id, id, text``: every line of a batch with id "i.i" from its 0-based position."""
    batches = read_table(spark, data_dir, "json_batches")
    return batches.select("batch_id", F.posexplode(lines("body")).alias("pos", "text")).select(
        "batch_id", F.concat_ws(".", F.col("pos").cast("string"), F.col("pos").cast("string")).alias("id"), "text"
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statement that states what assign_ids returns.

BATCH_TEXT_IDS_SQL = """
WITH p AS (
  SELECT batch_id, string_split_regex(body, '\\r\\n|\\r|\\n') AS parts,
         regexp_matches(body, '[\\r\\n]$') AS ends_in_break
  FROM json_batches WHERE body IS NOT NULL
),
l AS (SELECT batch_id, CASE WHEN ends_in_break THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM p)
SELECT batch_id, (i - 1) || '.' || (i - 1) AS id, ls[i] AS text
FROM l, LATERAL (SELECT unnest(generate_series(1, len(ls))) AS i) g
"""

_NON_BLANK_LINES = """
WITH p AS (
  SELECT batch_id, string_split_regex(body, '\\r\\n|\\r|\\n') AS parts,
         regexp_matches(body, '[\\r\\n]$') AS ends_in_break
  FROM json_batches WHERE body IS NOT NULL
),
l AS (SELECT batch_id, CASE WHEN ends_in_break THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM p),
n AS (
  SELECT batch_id, i::INTEGER AS line_no, ls[i] AS line
  FROM l, LATERAL (SELECT unnest(generate_series(1, len(ls))) AS i) g
),
b0 AS (
  SELECT *, CASE WHEN json_valid(line) THEN line ELSE '0' END AS valid_json
  FROM n WHERE regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') <> ''
),
b1 AS (SELECT *, json_type(valid_json) = 'OBJECT' AS ok FROM b0),
b AS (SELECT batch_id, line_no, ok, CASE WHEN ok THEN valid_json ELSE '{}' END AS line FROM b1),
g AS (
  SELECT batch_id, line_no, ok,
    json_extract_string(line, '$.name') AS name,
    CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(line, '$.age') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(line, '$.age') AS INTEGER) END AS age,
    CASE WHEN json_type(line, '$.tag') = 'ARRAY' THEN json_extract_string(line, '$.tag[*]') END AS tag,
    CASE WHEN json_type(line, '$.score') = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(line, '$.score[*]'),
                    lambda e: json_type(e) = 'NULL' OR (json_type(e) IN ('BIGINT', 'UBIGINT')
                      AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) BETWEEN -2147483648 AND 2147483647))), true)
         THEN list_transform(json_extract_string(line, '$.score[*]'), lambda e: CAST(e AS INTEGER)) END AS score
  FROM b WHERE ok
),
f AS (
  SELECT * FROM g
  UNION ALL
  SELECT batch_id, line_no, ok, NULL, NULL, NULL, NULL FROM b WHERE NOT ok
)
"""

PARSED_LINES_SQL = _NON_BLANK_LINES + "SELECT batch_id, line_no, ok, name, age, tag, score FROM f"

PARSED_DOCUMENTS_SQL = _NON_BLANK_LINES + "SELECT batch_id, line_no, name, age, tag, score FROM f WHERE ok"
