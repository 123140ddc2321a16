"""ordersight: delivery-operations analytics on Spark.

Profile a dirty order export, clean and enrich it, model it as a key-checked
star schema, load a typed warehouse and report operational KPIs, all as
DataFrame operators that run the same on a laptop or a cluster.

Packages:
    functions  Column -> Column expressions (text, numbers, geo, clock, calendar, labels)
    operators  DataFrame -> DataFrame steps (cleaning, profiling, star schema, checks, KPIs)
    sources    Parquet tables, headed CSV folders and the catalog warehouse
    plans      end-to-end jobs and one query per report over a folder of tables
    streaming  Structured Streaming versions of the row-level and running jobs
"""

__version__ = "0.1.0"
