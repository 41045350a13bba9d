"""DataFrame operators: projections, filters, joins, aggregates, dedup, top-k and data tests.

Operators take column names as arguments and know nothing about taxis; the
models, loaders and reports in ``farebox.plans`` compose them.
"""
