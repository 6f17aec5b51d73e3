"""Tables kept between steps, samples of bounded size, and keyed folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.session import new_work_dir

# A task holds several copies of a batch, so its memory follows the batch's bytes.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
LARGE_ROWS = {**SMALL_BATCHES, "spark.sql.parquet.columnarReaderBatchSize": "8"}  # for rows of about a megabyte


def stored(frame: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps then start from files that outlive any executor. The session
    has the given settings only while the frame is written.
    """
    spark, path = frame.sparkSession, new_work_dir(frame.sparkSession, name)
    before = {key: spark.conf.get(key) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            spark.conf.set(key, value)
        frame.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sample_by_key(frame: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """About `rows` of `total` rows, the same ones in every run: those with the lowest key hashes."""
    share = min(1.0, rows / max(total, 1))
    return frame.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def fold(key: str, folds: int = 5) -> Column:
    """Fold of a key: the CRC-32 of its decimal text, modulo `folds`; a null key is in fold 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(1))
