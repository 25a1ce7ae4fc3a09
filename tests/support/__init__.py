"""Shared test data, brute-force reference implementations and assertion helpers."""
