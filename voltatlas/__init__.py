"""Electric-vehicle market and charging analytics on Apache Spark.

Ingests registration workbooks and charger lists to produce typed silver data, gold feature tables, EV-share
predictions and metrics for a planning dashboard. ``voltatlas.jobs`` lists every job.
"""
