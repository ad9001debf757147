"""stockpulse: inventory planning on Spark.

From a feed of order lines it cleans and validates the data, measures demand
volatility, delivery reliability and margins, computes safety stock and
reorder points per category, compares service-level and lead-time scenarios
and forecasts daily demand for many series at once.  Every operator is a
function from DataFrames to a lazy DataFrame, so operators chain with
``DataFrame.transform`` and Catalyst plans the whole job.
"""

__version__ = "0.1.0"
