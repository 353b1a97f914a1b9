"""Brute-force reference jobs in plain Python that process one line or row at a time and share no library code."""
