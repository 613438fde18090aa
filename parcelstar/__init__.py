"""parcelstar: delivery analytics for an e-commerce marketplace on Apache Spark.

The library lands raw order-system exports as Parquet, models them as a star
schema (customers, products, calendar, delivered orders), reports late-delivery
rates and RFM customer segments, and trains, compares, stores and batch-applies
delivery-time regression models with MLlib.  Every function is a plain
DataFrame-to-DataFrame step, so Catalyst plans each query as a whole.

Subpackages:

* ``sources``   -- CSV and Parquet reading/writing, raw-table landing.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- staging projections, marts, reports, ranking, quality checks.
* ``modeling``  -- features, label encoding, regressors, model storage, serving.
* ``plans``     -- whole jobs over a folder of raw tables (one per report/table).
* ``streaming`` -- incremental landing, incremental fact table and report, upserts.
"""

__version__ = "0.1.0"
