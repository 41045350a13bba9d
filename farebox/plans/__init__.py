"""Models, loading pipelines, reports and data-test reports built from the operators.

Each module holds pure functions from DataFrames to a DataFrame, and job
functions taking ``(spark, root)`` that read the raw tables of a data folder,
run the plan, store what the job stores and return the result.
"""
