"""The jobs: one function per query.

Each query function takes ``(spark, root)``, where ``root`` is the folder holding
the raw tables, and returns a lazy DataFrame. The building blocks below them take
and return DataFrames, so they compose with each other and with a user's own
tables.
"""
