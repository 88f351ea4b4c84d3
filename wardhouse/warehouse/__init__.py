"""The star schema: five dimensions and one fact table, built and refreshed from the operational tables."""
