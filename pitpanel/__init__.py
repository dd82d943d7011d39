"""pitpanel: point-in-time player valuation analytics on Spark.

The package turns raw season statistics, value observations and fetched
transfer-history documents into a leak-free analytics table, checks it,
profiles it and compares regression models with chronological validation.
Every step is a DataFrame-in, DataFrame-out job; see README.md.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
