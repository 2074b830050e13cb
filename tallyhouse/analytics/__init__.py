"""Analytical queries that complement the five gold reports.

Each query takes a SparkSession and a bronze directory and returns a DataFrame. Orders are
deduplicated to their latest version unless the query is documented as building on a gold report.
"""
