"""Reusable DataFrame operators behind the reports.

Each operator takes DataFrames and column names and returns a lazy DataFrame;
none collects rows, caches or changes session settings.
"""
