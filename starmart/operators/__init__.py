"""Generic warehouse operators on plain DataFrames, independent of the bookstore domain."""
