"""Queries over a folder of tables, and the jobs that write the planning tables.

Each query function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a lazy DataFrame.
"""
