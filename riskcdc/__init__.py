"""riskcdc: change capture over daily customer risk-rating snapshots, on Spark.

Given full daily snapshots of customer risk ratings plus the factors and flags behind each
rating, it finds the customers that are new or re-rated each day, gathers the evidence behind
those ratings into one long table, and publishes one nested record per changed customer with
the evidence of its current and previous rating -- for one day or a whole date range.
"""

__version__ = "0.1.0"
