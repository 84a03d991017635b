"""Batch jobs that apply the plans and commit the result to a warehouse or a database."""
