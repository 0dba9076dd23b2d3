"""Airline job transformations. Plans read named tables and return DataFrames for jobs to write."""
