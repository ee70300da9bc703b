"""Small tables for the reference SQL."""

import duckdb


def duck_of(**tables):
    """A connection that sees the given DataFrames as tables."""
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return con
