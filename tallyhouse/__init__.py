"""A Spark order warehouse for online marketplaces, from raw CSV to bronze, silver and gold."""

__version__ = "0.2.0"
