"""Scalar expression helpers.

Most functions here take and return Spark SQL strings. Contracts have dozens of fields, and sending one expression to
the JVM for parsing is much cheaper than building the same expression tree through individual Column API calls.
"""
