"""Store inventory, and table import and export in JSON and CSV formats."""
