"""Spark jobs that turn a shop's daily CSV reports into a data mart, and the analyses built on it."""
