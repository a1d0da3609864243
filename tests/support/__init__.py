"""Test helpers, synthetic data and brute-force reference implementations."""
