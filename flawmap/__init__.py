"""Spark jobs that turn vulnerability (CVE) and product name (CPE) feeds into queryable tables."""

__version__ = "0.3.0"
