"""Parse raw CSV export lines (one row per physical line) into typed sales rows.

Each data line must hold exactly eight comma-separated fields; a field is
either unquoted (no comma or quote inside) or double-quoted with inner
quotes doubled. Parsing is native regular-expression work on the line
column, so it runs inside whole-stage code generation, split by split.
Lines that fail a rule go to a quarantine with the first failing reason;
blank lines and repeated header lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header line of every export file.
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"

# One CSV field: quoted (inner quotes doubled) or bare.
# Possessive, so that long fields need no deep stack.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*)'
LINE_OF_8 = rf"^{FIELD}(?:,{FIELD}){{7}}$"
# Field after a comma; the line is read with a leading comma so that no
# match is empty (an empty match would make the scan skip a character).
FIELD_AT = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*)'

INT_RE = r"^-?[0-9]+$"
DECIMAL_RE = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
CUSTOMER_RE = r"^[0-9]+(?:\.0*)?$"
ISO_TIME_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
US_TIME_RE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"

# Reasons of rejection, in the order in which they are checked.
REASONS = [
    "fields_malformed",
    "invoice_empty",
    "stock_code_empty",
    "quantity_invalid",
    "invoice_date_invalid",
    "price_invalid",
    "customer_id_invalid",
]


def _unquote(raw: Column) -> Column:
    """Strip outer quotes and undouble inner quotes; an empty field is null."""
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.substring(raw, 2, F.length(raw) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value == "", F.lit(None)).otherwise(value)


def _part(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i).cast("int")


def _parse_time(s: Column) -> Column:
    iso = F.try_make_timestamp_ntz(
        _part(s, ISO_TIME_RE, 1), _part(s, ISO_TIME_RE, 2), _part(s, ISO_TIME_RE, 3),
        _part(s, ISO_TIME_RE, 4), _part(s, ISO_TIME_RE, 5), _part(s, ISO_TIME_RE, 6),
    )
    us = F.try_make_timestamp_ntz(
        _part(s, US_TIME_RE, 3), _part(s, US_TIME_RE, 1), _part(s, US_TIME_RE, 2),
        _part(s, US_TIME_RE, 4), _part(s, US_TIME_RE, 5), F.lit(0),
    )
    # A seconds field of 60 would roll into the next minute; it is not a real time.
    return F.when(s.rlike(ISO_TIME_RE) & (_part(s, ISO_TIME_RE, 6) < 60), iso).when(s.rlike(US_TIME_RE), us)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its parsed columns and ``reason`` (null when valid)."""
    line = F.col("line")
    skipped = (F.col("line_no") == 1) | line.rlike(r"^\s*$") | (line == HEADER)
    rows = lines.filter(~skipped)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AT), 1)
    rows = rows.withColumn("_ok8", line.rlike(LINE_OF_8)).withColumn("_f", F.when(F.col("_ok8"), fields))
    f = [_unquote(F.col("_f")[i]) for i in range(8)]
    rows = rows.select(
        "file_name", "line_no", "line", "_ok8",
        f[0].alias("invoice"), f[1].alias("stock_code"), f[2].alias("description"),
        f[3].alias("_q"), f[4].alias("_d"), f[5].alias("_p"), f[6].alias("_c"), f[7].alias("country"),
    )
    ts = _parse_time(F.col("_d"))
    reason = (
        F.when(~F.col("_ok8"), F.lit(REASONS[0]))
        .when(F.col("invoice").isNull(), F.lit(REASONS[1]))
        .when(F.col("stock_code").isNull(), F.lit(REASONS[2]))
        .when(~F.coalesce(F.col("_q").rlike(INT_RE), F.lit(False)) | F.col("_q").try_cast("long").isNull(), F.lit(REASONS[3]))
        .when(ts.isNull(), F.lit(REASONS[4]))
        .when(~F.coalesce(F.col("_p").rlike(DECIMAL_RE), F.lit(False)), F.lit(REASONS[5]))
        .when(F.col("_c").isNotNull() & ~F.coalesce(F.col("_c").rlike(CUSTOMER_RE), F.lit(False)), F.lit(REASONS[6]))
    )
    return rows.select(
        "file_name", "line_no", "line",
        "invoice", "stock_code", "description",
        F.col("_q").try_cast("long").alias("quantity"),
        ts.alias("invoice_date"),
        F.col("_p").try_cast("double").alias("price"),
        F.when(F.col("_c").isNotNull(), F.regexp_extract(F.col("_c"), r"^([0-9]+)", 1).try_cast("long")).alias("customer_id"),
        "country",
        reason.alias("reason"),
    )


PARSED_COLUMNS = ["file_name", "line_no", "invoice", "stock_code", "description", "quantity", "invoice_date",
                  "price", "customer_id", "country"]


def parsed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
