"""Reusable DataFrame operators: cleansing, dense surrogate keys, size-checked joins,
and the as-of version join."""
