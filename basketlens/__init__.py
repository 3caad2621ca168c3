"""basketlens: customer analytics on Spark.

Profiles and cleans retail invoice lines, segments customers by recency,
frequency and spend (RFM), fits BG/NBD purchase and Gamma-Gamma spend models
as distributed Spark jobs, forecasts purchases and discounted lifetime value,
and exports value tiers and campaign audiences.  Everything is a
``DataFrame -> DataFrame`` function that composes with ``df.transform``.
"""

__version__ = "0.1.0"
