"""Lazy DataFrame-to-DataFrame operators for interval time series."""
