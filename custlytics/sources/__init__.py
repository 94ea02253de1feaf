"""Reading the source tables and locating the tables the jobs write."""

from custlytics.sources.tables import read_table, read_stream
