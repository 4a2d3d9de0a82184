"""DataFrame operators: each takes and returns DataFrames keyed by ``series_id``."""
