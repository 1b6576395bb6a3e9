"""Test data builders and assertion helpers. All names and matches are fictional."""
