"""Column-level functions: envelope schema, JSON decode/encode, flattening, times."""
