"""Cleaning, auditing and analysis of parking-ticket (citation) tables on Spark.

Every function takes and returns DataFrames (or Columns) built from Spark's
own expressions; the caller owns the session and decides when to act.
"""
