"""Sales reports and models.

Most functions take the sales DataFrame returned by :func:`weekledger.analytics.sales.filter_valid_sales`. It has
one row per store and date, so each store's time series is bounded by the number of calendar days, regardless of the
store count or raw input volume. Per-store window functions and list aggregations rely on this bound.
"""
