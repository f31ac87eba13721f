"""Validation of landed NDJSON lines before they reach bronze.

A line is good when it is exactly one JSON object (surrounding white space
allowed, a byte-order mark not) and its `ingested_at`, when checked, is
ISO 8601 text with an offset. Spark's JSON parser accepts text after the
first value, so a line is parsed again as the item of an array and of an
object, where nothing can follow it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.json import json_scalar_text

_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def is_single_json_object(line: Column) -> Column:
    """True when the text is exactly one JSON object, without text after it."""
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))), "$", "array<variant>")
    value = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    return F.coalesce(
        (F.size(items) == 1) & F.schema_of_variant(F.get(items, F.lit(0))).startswith("OBJECT") & value.isNotNull(), F.lit(False))


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return F.regexp_replace(line, r"^[ \t\r\n]+|[ \t\r\n]+$", "") == ""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds the parsed line (`doc`, variant) and the validity flags of each line.

    Columns added: `is_json`, `ingested_at_text`, `ingested_at_ok`,
    `run_id_text`; the parse happens once per line.
    """
    doc = F.try_parse_json(F.col("line"))
    p = lines.withColumn("doc", F.when(is_single_json_object(F.col("line")), doc))
    p = p.withColumn("is_json", F.col("doc").isNotNull()
                     & F.schema_of_variant("doc").startswith("OBJECT"))
    at = F.variant_get("doc", "$.ingested_at", "variant")
    at_text = F.when(F.schema_of_variant(at) == "STRING", F.variant_get(at, "$", "string"))
    p = p.withColumn("ingested_at_present", at.isNotNull() & (F.schema_of_variant(at) != "VOID"))
    p = p.withColumn("ingested_at_text", at_text)
    p = p.withColumn("ingested_at_ok",
                     F.col("ingested_at_text").rlike(_ISO_WITH_OFFSET)
                     & F.col("ingested_at_text").try_cast("timestamp").isNotNull())
    p = p.withColumn("run_id_text", json_scalar_text(F.variant_get("doc", "$.run_id", "variant")))
    return p


def envelope_from_doc() -> list[Column]:
    """Bronze envelope columns from a parsed line: text fields and payloads as JSON text."""
    def text(field: str) -> Column:
        return json_scalar_text(F.variant_get("doc", f"$.{field}", "variant"))

    def payload(field: str) -> Column:
        v = F.variant_get("doc", f"$.{field}", "variant")
        return F.when(F.schema_of_variant(v) != "VOID", F.to_json(v))

    return [
        F.col("run_id_text").alias("run_id"),
        F.col("ingested_at_text").try_cast("timestamp").alias("ingested_at"),
        text("source").alias("source"),
        text("community").alias("community"),
        payload("params").alias("params"),
        payload("raw_response").alias("raw_response"),
    ]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); a file delivered twice counts once."""
    return lines.dropDuplicates(["file_name", "line_no"])


def file_load(lines: DataFrame) -> DataFrame:
    """Whole-file verdicts, one row per non-blank distinct line.

    Adds `bad` (this line) and `file_loads` (no bad line in its file) plus
    the envelope columns. The file verdict is a window over `file_name`: a
    file holds a handful of lines, so the partitions stay small, and each
    line is parsed once for both the report and the rows.
    """
    p = parse_lines(distinct_lines(lines).where(~is_blank(F.col("line"))))
    bad = ~F.col("is_json") | (F.col("ingested_at_present") & ~F.col("ingested_at_ok"))
    p = p.withColumn("bad", bad)
    p = p.withColumn("file_loads", ~F.max("bad").over(Window.partitionBy("file_name")))
    return p.select("file_name", "line_no", "bad", "file_loads", *envelope_from_doc())


def file_report(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per file: lines, bad_lines, loaded, loaded_rows. A file of blank lines loads 0 rows."""
    report = lines.select("file_name").distinct().join(verdicts, "file_name", "left").groupBy("file_name").agg(
        F.count("line_no").alias("lines"), F.count_if("bad").alias("bad_lines"))
    return report.select(
        "file_name", "lines", "bad_lines", (F.col("bad_lines") == 0).alias("loaded"),
        F.when(F.col("bad_lines") == 0, F.col("lines")).otherwise(0).alias("loaded_rows"))


def file_rows(verdicts: DataFrame) -> DataFrame:
    """Envelope rows of the files that load, with their file and line number."""
    return verdicts.where("file_loads").select(
        "file_name", "line_no", "run_id", "ingested_at", "source", "community", "params",
        "raw_response")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Distinct, non-blank lines with their parse and validity flags."""
    return parse_lines(distinct_lines(lines).where(~is_blank(F.col("line"))))


def quarantine(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Line-by-line validation: status 'loaded' or 'quarantined', with a reason.

    Reasons, the first that applies: not_json, bad_ingested_at (missing,
    null or not ISO 8601 with an offset), missing_run_id. Envelope columns
    are filled for loaded lines. `parsed` (from `parsed_lines`) can be
    passed to reuse a stored parse.
    """
    p = parsed if parsed is not None else parsed_lines(lines)
    reason = (F.when(~F.col("is_json"), "not_json")
               .when(~F.coalesce(F.col("ingested_at_ok"), F.lit(False)), "bad_ingested_at")
               .when(F.col("run_id_text").isNull(), "missing_run_id"))
    p = p.withColumn("reason", reason)
    return p.select(
        "file_name", "line_no", "line",
        F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined").alias("status"),
        "reason", *envelope_from_doc())


# Reference SQL (DuckDB) for line validation, used by tests. DuckDB's
# `json_valid` is strict: trailing text and a byte-order mark fail it.
LANDED_LINES_CTE = r"""
l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM landing_lines),
nb AS (SELECT * FROM l WHERE regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''),
p AS (
  SELECT file_name, line_no, line,
         CASE WHEN json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'
              THEN CAST(line AS JSON) END AS doc
  FROM nb
),
v AS (
  SELECT *, doc IS NOT NULL AS is_json,
         doc IS NOT NULL AND json_type(doc, '$.ingested_at') IS NOT NULL
             AND json_type(doc, '$.ingested_at') <> 'NULL' AS at_present,
         CASE WHEN json_type(doc, '$.ingested_at') = 'VARCHAR'
              THEN json_extract_string(doc, '$.ingested_at') END AS at_text,
         CASE WHEN json_type(doc, '$.run_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
              ELSE json_extract_string(doc, '$.run_id') END AS run_id
  FROM p
),
w AS (
  SELECT *, coalesce(regexp_full_match(at_text,
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              AND TRY_CAST(at_text AS TIMESTAMPTZ) IS NOT NULL, false) AS at_ok
  FROM v
)
"""

NDJSON_FILE_LOAD_SQL = "WITH " + LANDED_LINES_CTE + """
SELECT file_name, count(line_no) AS lines, count(*) FILTER (WHERE bad) AS bad_lines,
       count(*) FILTER (WHERE bad) = 0 AS loaded,
       CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN count(line_no) ELSE 0 END AS loaded_rows
FROM (SELECT DISTINCT file_name FROM landing_lines)
LEFT JOIN (SELECT *, NOT is_json OR (at_present AND NOT at_ok) AS bad FROM w) USING (file_name)
GROUP BY file_name
"""

NDJSON_QUARANTINE_SQL = "WITH " + LANDED_LINES_CTE + """
SELECT file_name, line_no, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status,
       reason
FROM (SELECT *, CASE WHEN NOT is_json THEN 'not_json' WHEN NOT at_ok THEN 'bad_ingested_at'
                     WHEN run_id IS NULL THEN 'missing_run_id' END AS reason FROM w)
"""

TYPED_CAST_QUARANTINE_SQL = "WITH " + LANDED_LINES_CTE + r""",
lists AS (
  SELECT file_name, line_no,
         CASE WHEN json_type(doc, '$.raw_response.data.children') = 'ARRAY'
              THEN CAST(json_extract(doc, '$.raw_response.data.children') AS JSON[]) END AS kids
  FROM w WHERE is_json
),
kids AS (
  SELECT file_name, line_no, unnest(kids) AS child, generate_subscripts(kids, 1) - 1 AS child_index
  FROM lists
),
vals AS (
  SELECT file_name, line_no, child_index,
    CASE WHEN json_type(child, '$.data.id') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.id') END AS post_id,
    CASE WHEN json_type(child, '$.data.score') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.score') END AS score,
    CASE WHEN json_type(child, '$.data.num_comments') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.num_comments') END AS num_comments,
    CASE WHEN json_type(child, '$.data.is_self') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.is_self') END AS is_self,
    CASE WHEN json_type(child, '$.data.created_utc') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.created_utc') END AS created_utc
  FROM kids
),
checked AS (
  SELECT *,
    score IS NOT NULL AND NOT coalesce(TRY_CAST(score AS DOUBLE) = floor(TRY_CAST(score AS DOUBLE)), false) AS bad_score,
    num_comments IS NOT NULL AND NOT coalesce(TRY_CAST(num_comments AS DOUBLE) = floor(TRY_CAST(num_comments AS DOUBLE)), false) AS bad_comments,
    is_self IS NOT NULL AND lower(is_self) NOT IN ('true', 'false') AS bad_self,
    created_utc IS NOT NULL AND NOT coalesce(TRY_CAST(created_utc AS DOUBLE) = floor(TRY_CAST(created_utc AS DOUBLE)), false) AS bad_created
  FROM vals
)
SELECT file_name, line_no, CAST(child_index AS INTEGER) AS child_index, post_id,
  CASE WHEN bad_score THEN 'score' WHEN bad_comments THEN 'num_comments'
       WHEN bad_self THEN 'is_self' ELSE 'created_utc' END AS field,
  CASE WHEN bad_score THEN score WHEN bad_comments THEN num_comments
       WHEN bad_self THEN is_self ELSE created_utc END AS raw_value
FROM checked WHERE bad_score OR bad_comments OR bad_self OR bad_created
"""
