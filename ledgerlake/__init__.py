"""ledgerlake: sales and budget analytics for a group of legal entities, built on Spark.

The package turns landed ERP extracts, dimension extracts and planning workbooks
into a silver layer, a six-table star schema and a set of reports (budget against
actual, prior year, year to date, promotions, reconciliation and data quality).

Layout:
    functions/  column expressions shared by every operator (keys, text, money)
    sources/    table readers, delivered-file decoding and sinks
    operators/  DataFrame -> DataFrame operators, one module per subject
    plans/      jobs that read a data folder and compose operators; each takes
                (spark, data_dir) and returns a DataFrame
    streaming/  Structured Streaming jobs (upserts, once-only landing, alerts)
"""

__all__ = ["profile"]
