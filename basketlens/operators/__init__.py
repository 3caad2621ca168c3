"""DataFrame operators: cleaning, profiling, ranking, RFM, lifetime summaries and model fits."""
