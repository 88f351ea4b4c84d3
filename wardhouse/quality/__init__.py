"""Data quality checks for rule violations, suspect records, and warehouse integrity and freshness."""
