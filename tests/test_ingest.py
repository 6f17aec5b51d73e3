"""CSV export parsing, landing merge and incremental refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickcast import schema as S
from tickcast.operators import incremental
from tickcast.plans import feature_sql, ingest_jobs, ingest_sql
from tickcast.session import new_work_dir
from tickcast.sources import csv_export


def test_csv_ingest_matches_sql(spark, sf001):
    assert_same(ingest_jobs.csv_export_ingest(spark, sf001), ingest_sql.CSV_EXPORT_INGEST_SQL, sf001)


def test_csv_ingest_matches_sql_odd(spark, odd_dir):
    assert_same(ingest_jobs.csv_export_ingest(spark, odd_dir), ingest_sql.CSV_EXPORT_INGEST_SQL, odd_dir)


def test_csv_parse_rules(spark):
    # Made-up export lines covering the parse rules.
    lines = [
        ("f.csv", 1, csv_export.HEADER),
        ("f.csv", 2, '1,85123A,"CUP, ""BIG""",6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom'),
        ("f.csv", 3, "2,85123A,MUG,12x,2010-12-01 08:26:00,2.55,17850.0,France"),
        ("f.csv", 4, ""),
        ("f.csv", 5, csv_export.HEADER),
        ("f.csv", 6, "3,22,PEN,1,31/02/2011 25:61,1.0,,Spain"),
        ("f.csv", 7, "4,22,PEN,1,12/24/2010 10:15,1.0,,Spain,extra"),
        ("f.csv", 8, "5,22,PEN,1,12/24/2010 10:15,1.0,,Spain"),
        ("f.csv", 9, "6,22,PEN,-3,2010-12-0"),
        ("f.csv", 10, ",22,PEN,1,12/24/2010 10:15,1.0,,Spain"),
        ("f.csv", 11, "7,22,PEN,1,12/24/2010 10:15,1.0,123.5,Spain"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = {r["line_no"]: r for r in csv_export.parse_export_lines(df).collect()}
    assert set(parsed) == {2, 3, 6, 7, 8, 9, 10, 11}
    assert parsed[2]["reason"] is None and parsed[2]["description"] == 'CUP, "BIG"'
    assert parsed[2]["customer_id"] == 17850 and parsed[2]["quantity"] == 6
    assert parsed[3]["reason"] == "quantity_invalid"
    assert parsed[6]["reason"] == "invoice_date_invalid"
    assert parsed[7]["reason"] == "fields_malformed"
    assert parsed[8]["reason"] is None and parsed[8]["customer_id"] is None
    assert str(parsed[8]["invoice_date"]) == "2010-12-24 10:15:00"
    assert parsed[9]["reason"] == "fields_malformed"
    assert parsed[10]["reason"] == "invoice_empty"
    assert parsed[11]["reason"] == "customer_id_invalid"


def test_every_export_line_is_loaded_rejected_or_skipped(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        lines = spark.read.parquet(f"{folder}/export_lines.parquet")
        skipped = lines.where((lines.line_no == 1) | lines.line.rlike(r"^\s*$") | (lines.line == csv_export.HEADER)).count()
        rejects = ingest_jobs.csv_export_rejects(spark, folder)
        assert rejects.count() + ingest_jobs.csv_export_ingest(spark, folder).count() + skipped == lines.count()
        assert {r.reason for r in rejects.select("reason").distinct().collect()} <= set(csv_export.REASONS)
        assert rejects.join(lines, ["file_name", "line_no", "line"], "left_anti").count() == 0


def test_csv_ingest_keeps_existing_target(spark, sf0001):
    target = new_work_dir(spark, "ingest_test")
    first = ingest_jobs.csv_export_ingest(spark, sf0001, target).count()
    again = ingest_jobs.csv_export_ingest(spark, sf0001, target).count()
    rewritten = ingest_jobs.csv_export_ingest(spark, sf0001, target, rewrite=True).count()
    assert first == again == rewritten > 0


def test_landing_merge_matches_sql(spark, sf001):
    assert_same(ingest_jobs.transactions_landing_merge(spark, sf001), ingest_sql.TRANSACTIONS_LANDING_MERGE_SQL, sf001)


def test_landing_merge_in_steps_and_rerun(spark, odd_dir):
    path = new_work_dir(spark, "merge_steps")
    ingest_jobs.transactions_landing_merge(spark, odd_dir, path, max_days=150)
    again = ingest_jobs.transactions_landing_merge(spark, odd_dir, path, max_days=150)
    assert_same(again, ingest_sql.TRANSACTIONS_LANDING_MERGE_SQL, odd_dir)


@pytest.mark.parametrize("max_days, looks", [(None, 1), (1, 4), (2, 2)])
def test_landing_merge_reads_lines_no_more_than_needed(spark, tmp_path, monkeypatch, max_days, looks):
    # Made-up lines: copies within a day, a line with nulls, and one that has no landing time.
    rows = [("1", "22", None, 1, dt.datetime(2011, 1, 1), None, None, "Spain", day and dt.datetime(2011, 1, day))
            for day in (2, 2, 3, None)]
    lines = spark.createDataFrame(rows, S.RETAIL_LINES)
    lines.write.parquet(str(tmp_path / "retail_lines.parquet"))
    seen, pending = [], incremental.pending_days
    monkeypatch.setattr(incremental, "pending_days", lambda *a: (seen.append(1), pending(*a))[1])
    with monkeypatch.context() as m:
        m.setattr(type(lines), "count", lambda df: pytest.fail("the lines are counted already"))
        merged = ingest_jobs.transactions_landing_merge(spark, str(tmp_path), max_days=max_days)
    assert sorted(r.loaded_at.day for r in merged.collect()) == [2, 3]
    assert len(seen) == looks


def test_lines_that_land_late_for_a_merged_day_or_an_earlier_one(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/retail_lines.parquet")
    day = F.to_date("loaded_at")
    late = (day == F.lit("2010-06-01")) & (F.col("quantity") % 2 == 0) | (day == F.lit("2010-06-02"))
    assert lines.where(late).count() > 1
    table, ticks_table = new_work_dir(spark, "late_lines"), new_work_dir(spark, "late_ticks")
    build = ingest_jobs._ticks_of(7)
    for landed in (lines.where(~late), lines, lines):
        merged = incremental.merge_landed_lines(spark, landed, table)
        rebuilt = incremental.refresh_by_product(spark, landed, ticks_table, build, "StockCode")
    assert merged == rebuilt == []
    assert_same(incremental.read_curated(spark, table), ingest_sql.TRANSACTIONS_LANDING_MERGE_SQL, sf0001)
    assert_same(incremental.read_product_table(spark, ticks_table), feature_sql.TICK_DEMAND_SQL, sf0001)


@pytest.mark.parametrize("max_days", [None, 200])
def test_tick_incremental_merge(spark, odd_dir, max_days):
    df = ingest_jobs.tick_demand_incremental_merge(spark, odd_dir, max_days=max_days)
    assert_same(df, feature_sql.TICK_DEMAND_SQL, odd_dir)


def test_feature_incremental_refresh_in_steps(spark, sf0001):
    df = ingest_jobs.feature_table_incremental_refresh(spark, sf0001, max_days=250)
    assert_same(df, feature_sql.FEATURE_MATRIX_TRAINING_SQL, sf0001)


def test_csv_files_to_parquet(spark, tmp_path):
    from tickcast.sources import csv_files

    # A made-up export file with both date formats and a quoted description.
    src = tmp_path / "export.csv"
    src.write_text(
        csv_export.HEADER + "\n"
        '1,85123A,"CUP, BIG",6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom\n'
        "2,22,PEN,3,12/24/2010 10:15,1.0,,Spain\n"
    )
    dst = str(tmp_path / "out")
    assert csv_files.csv_to_parquet(spark, str(src), dst)
    assert not csv_files.csv_to_parquet(spark, str(src), dst)
    rows = sorted(spark.read.parquet(dst).collect(), key=lambda r: r["invoice"])
    assert rows[0]["description"] == "CUP, BIG" and rows[0]["customer_id"] == 17850
    assert str(rows[1]["invoice_date"]) == "2010-12-24 10:15:00" and rows[1]["customer_id"] is None
