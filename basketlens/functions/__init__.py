"""Column expressions: dates, special functions, RFM codes and model formulas.

They are built from ``pyspark.sql.functions`` and stay inside the JVM, except
for the hypergeometric series of the purchase forecasts, which an Arrow UDF
sums.  ``likelihoods`` holds the NumPy versions that the fits use.
"""
