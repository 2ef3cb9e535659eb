"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables use a temporary store. To persist the tables, call the underlying job with your
own store. The ``sql`` directory contains DuckDB SQL reference implementations of most queries for the tests.
"""
