"""Runnable jobs: each reads a data folder and returns or writes DataFrames."""
