"""haulkpi: freight operations KPIs as lazy Spark DataFrames.

Given the ten operational tables of a trucking business (loads, trips, delivery
events, fuel purchases, maintenance records, safety incidents and the truck,
driver, customer and route dimensions) the package computes executive, fleet,
driver, customer and route KPIs with built-in Spark expressions only.

Layout:
    sources    declared schemas and typed readers (parquet / CSV), the Tables holder
    functions  column expressions shared by every report (ratios, rounding, months)
    operators  reusable plan shapes: stack-and-aggregate, scalable ordered ranks
    plans      the reports themselves, one module per subject area
    streaming  daily additive buckets fed by Structured Streaming
    jobs       one ``(spark, data_dir)`` entry point per report
"""

__version__ = "0.1.0"
