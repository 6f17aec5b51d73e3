"""Writers: parquet tables under an explicit existing-target policy, JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_mode(rewrite: bool) -> str:
    """Replace an existing target only when asked; otherwise keep it as it is."""
    return "overwrite" if rewrite else "ignore"


def write_keyed_table(df: DataFrame, path: str, cluster_cols: list[str], sort_cols: list[str],
                      rewrite: bool = True) -> None:
    """Write parquet (snappy) with rows clustered by key inside each file.

    The frames written here come out of per-product windows and are already
    hash-partitioned by product, so sorting within partitions clusters each
    product's rows without another shuffle.
    """
    (
        df.sortWithinPartitions(*sort_cols)
        .write.mode(save_mode(rewrite))
        .option("compression", "snappy")
        .parquet(path)
    )


def write_split_tables(tagged: DataFrame, root: str, rewrite: bool = True) -> None:
    """Write rows tagged by ``split`` as one table per split value, in one pass."""
    tagged.hint("rebalance", "split").write.mode(save_mode(rewrite)).option("compression", "snappy").partitionBy(
        "split"
    ).parquet(root)


def write_parquet(df: DataFrame, path: str, rewrite: bool = False, partition_by: list[str] | None = None) -> None:
    w = df.write.mode(save_mode(rewrite)).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json_records(df: DataFrame, path: str, rewrite: bool = True) -> None:
    """One JSON object per line (JSON lines), keys in column order."""
    df.write.mode(save_mode(rewrite)).json(path)
