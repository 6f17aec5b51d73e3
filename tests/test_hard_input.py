from pyspark.sql import functions as F
from tickcast.operators.reshape import pivot_by_product
from tickcast.sources.csv_export import FIELD_AT, LINE_OF_8


def test_codes_that_differ_in_case_keep_their_columns(spark, tmp_path):
    rows = spark.createDataFrame([("d1", "14912Z", 1), ("d1", "14912z", 2), ("d2", "14912z", 3)], "day string, code string, units int")
    pivot_by_product(rows, "day", "code", "units").write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide"))
    assert set(wide.columns) == {"day", "14912Z", "14912z_2"}
    assert sorted(tuple(r) for r in wide.collect()) == [("d1", 1, 2), ("d2", None, 3)]


def test_long_quoted_field_is_read(spark):
    field = '"' + "long, text" * 10_000 + '""x"'
    line = spark.createDataFrame([(f"1,2,{field},4,5,6,7,8",)], "line string")
    row = line.select(F.col("line").rlike(LINE_OF_8).alias("ok"), F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD_AT), F.lit(1)).alias("f")).first()
    assert row.ok and len(row.f) == 8 and row.f[2] == field
