"""Reusable DataFrame operators. Each takes and returns DataFrames and
names its columns through arguments, so it works on any star, not only the
sales model in ``starmart.plans``."""
