"""shopsignal: retail customer analytics on Spark.

Joins web-session exports with an order star schema to segment customers (RFM),
profile purchase and return behaviour, and train return-prediction models.
Every job is a DataFrame -> DataFrame function; writers take their output
locations as arguments.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
