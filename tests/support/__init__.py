"""Test data builders and single-machine reference implementations for verifying results."""
