"""Batch jobs that run the plans and publish the tables, view and index."""
