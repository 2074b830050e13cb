"""Models of deliveries, freight, customers, reviews and demand.

Each predictive model is trained on data available before a cutoff and returns its predictions for
the holdout period alongside the actual values.
"""
