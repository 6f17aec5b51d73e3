"""tickcast: retail demand and pricing jobs on Spark DataFrames.

Raw invoice lines become a gap-free grid of fixed-length time windows
("ticks") per product with lag, trend, price and calendar features; a
boosted-tree model learns next-tick demand from them, and a recursive
forecast picks a revenue-maximising price per product.
"""

__all__ = ["config", "session"]
