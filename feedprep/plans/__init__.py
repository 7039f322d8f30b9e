"""The feeds and reports, each as a function over DataFrames plus a
``*_job(spark, root)`` form reading the raw tables under ``root``."""
