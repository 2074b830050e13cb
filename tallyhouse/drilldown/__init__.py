"""Short queries for tracing a surprising figure back to the rows and rules behind it.

Each takes a session and a bronze folder and shows one step of the way from raw text to report.
"""
