"""Staging, warehouse and mart transforms, the jobs that run them, and reports."""
