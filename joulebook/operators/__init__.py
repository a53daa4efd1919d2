"""Reusable DataFrame transformations shared by the reports, batch jobs and streaming queries."""
