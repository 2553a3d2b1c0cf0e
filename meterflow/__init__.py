"""meterflow: gas-meter analytics on Spark.

Repairs gaps in cumulative dial readings, derives per-period consumption,
correlates it with economic indicators and assigns every installation to a
consumption segment and a census segment by nearest medoid, over whole tables
or incrementally from per-stage work queues.

Every job is a DataFrame plan built from built-in Spark SQL functions; series
are kept as one array per installation so that the four stages run row-local,
without shuffling the meter table.
"""

__version__ = "0.1.0"
