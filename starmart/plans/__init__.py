"""Transformations from source tables to warehouse tables, and the jobs that load them."""
