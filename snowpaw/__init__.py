"""Snowflake-schema sales warehouse for a pet-shop chain, built on Spark DataFrames.

Two raw sales feeds (a nullable one and a defaulted one, 50 flat columns each) are conformed,
merged into eight dimensions with dense surrogate keys and one sales fact, and summarised into
six report marts plus a set of analysis queries.  Every step is a DataFrame -> DataFrame
function; I/O sits at the edges in :mod:`snowpaw.sources`.
"""

__all__ = ["schema", "session"]
