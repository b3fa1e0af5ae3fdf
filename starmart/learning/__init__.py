"""Models trained on warehouse data with Spark ML and DataFrame operations.

The predictive jobs use a time-based train/test split: they train only on data before the split
date and score the rest, so that predictions can be evaluated against actual outcomes.
"""
