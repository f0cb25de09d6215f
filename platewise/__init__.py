"""Order and customer analytics for restaurant-order data, built on Spark DataFrames.

Raw CSV drops of order lines and line options are conformed into typed silver
tables, aggregated into an order fact and a customer-day snapshot, and reported
on (segments, churn, monthly sales, loyalty, locations, discounts), with
data-quality suites compiled to single distributed aggregates.

Layout:

- ``functions``  column expressions: lenient parsing, exact money sums, ranking
- ``sources``    raw tables, CSV feeds, partitioned Parquet storage, catalog
- ``operators``  DataFrame -> DataFrame building blocks and reports
- ``plans``      end-to-end jobs that read raw tables and return results
- ``streaming``  Structured Streaming versions of the ingestion jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas"]
