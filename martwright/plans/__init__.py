"""Batch jobs, grouped by subject area. Each subpackage's ``queries`` module runs them on a directory of input tables."""
