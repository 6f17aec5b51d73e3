"""Jobs on products and their sales history, and the product list's reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast import config
from tickcast.operators import cleaning, products, returns, slow_movers
from tickcast.sources.tables import read_retail_lines

PRODUCT_MASTER_SQL = """
WITH clean AS (
  SELECT stock_code, nullif(trim(regexp_replace(description, ' +', ' ', 'g')), '') AS description,
         translate(stock_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS product
  FROM retail_lines
  WHERE quantity > 0 AND description IS DISTINCT FROM 'None' AND price >= 0 AND NOT isnan(price)
    AND stock_code NOT LIKE '%C%' AND length(regexp_replace(stock_code, '[^a-zA-Z]', '', 'g')) <= 1
), codes AS (
  SELECT product, stock_code, count(*) AS n FROM clean GROUP BY ALL
), names AS (
  SELECT product, description, count(*) AS n FROM clean WHERE description IS NOT NULL GROUP BY ALL
), main AS (
  SELECT product, stock_code AS main_code FROM codes
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY n DESC, stock_code) = 1
), named AS (
  SELECT product, description FROM names
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY n DESC, description) = 1
)
SELECT stock_code, main_code, description, n AS code_lines, (sum(n) OVER (PARTITION BY product))::BIGINT AS product_lines
FROM codes JOIN main USING (product) LEFT JOIN named USING (product)
"""


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, main code and number of lines of every product code."""
    return products.product_master(cleaning.clean_transactions(read_retail_lines(spark, data_dir)))


def sales_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that customers bought, returned and kept, per product and day."""
    return returns.net_of_returns(read_retail_lines(spark, data_dir))


def slow_mover_forecast(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START, alpha: float = 0.1) -> DataFrame:
    """Expected weekly units of the products that the demand model leaves out."""
    return slow_movers.slow_mover_forecast(cleaning.history_cutoff(read_retail_lines(spark, data_dir), start), start, alpha)
