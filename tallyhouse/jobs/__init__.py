"""Restartable jobs that load data from the landing folder through the warehouse layers."""
