"""Test data builders and pure-Python reference implementations used to verify the library."""
