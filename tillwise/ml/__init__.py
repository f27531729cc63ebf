"""Feature engineering, models and evaluation. Training uses MLlib; the rest uses DataFrames."""
