"""Readers and writers: input tables, CSV files, stored features, stored models and scratch space."""
