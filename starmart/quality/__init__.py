"""Data quality jobs that report on source data issues, rejected rows and loaded data."""
