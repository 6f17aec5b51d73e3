"""Reference SQL (DuckDB) for the ingest and table-maintenance jobs."""

from tickcast.sources.csv_export import CUSTOMER_RE, DECIMAL_RE, HEADER, INT_RE, ISO_TIME_RE, US_TIME_RE

FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'
FIELD_AT = r',("(?:[^"]|"")*"|[^,"]*)'
_LINE_OF_8 = f"{FIELD}(?:,{FIELD}){{7}}"


def _unq(i: int) -> str:
    raw = f"regexp_extract_all(',' || line, '{FIELD_AT}', 1)[{i + 1}]"
    return (
        f"nullif(CASE WHEN starts_with({raw}, '\"') "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END, '')"
    )


# Parsed export rows: exactly eight well-quoted fields and typed values.
CSV_EXPORT_INGEST_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line FROM export_lines
  WHERE trim(line) <> '' AND line <> '{HEADER}' AND regexp_full_match(line, '{_LINE_OF_8}')
), f AS (
  SELECT file_name, line_no,
         {_unq(0)} AS invoice, {_unq(1)} AS stock_code, {_unq(2)} AS description,
         {_unq(3)} AS q, {_unq(4)} AS d, {_unq(5)} AS p, {_unq(6)} AS c, {_unq(7)} AS country
  FROM l
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '{ISO_TIME_RE[1:-1]}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(d, '{US_TIME_RE[1:-1]}') THEN try_strptime(d, '%m/%d/%Y %H:%M') END AS ts
  FROM f
)
SELECT file_name, line_no, invoice, stock_code, description, TRY_CAST(q AS BIGINT) AS quantity,
       CAST(ts AS TIMESTAMP) AS invoice_date, TRY_CAST(p AS DOUBLE) AS price,
       TRY_CAST(regexp_extract(c, '^([0-9]+)', 1) AS BIGINT) AS customer_id, country
FROM t
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL
  AND regexp_full_match(q, '{INT_RE[1:-1]}') AND TRY_CAST(q AS BIGINT) IS NOT NULL
  AND regexp_full_match(p, '{DECIMAL_RE[1:-1]}')
  AND (c IS NULL OR regexp_full_match(c, '{CUSTOMER_RE[1:-1]}'))
  AND ts IS NOT NULL
"""

TRANSACTIONS_LANDING_MERGE_SQL = """
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country, loaded_at
FROM retail_lines
"""
