"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that publish output also take an output directory. See `kerbline.plans.catalog` for the full list.
"""
