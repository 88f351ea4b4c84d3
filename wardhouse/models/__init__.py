"""Predictive models for planning, fitted with Spark MLlib on pre-aggregated data."""
