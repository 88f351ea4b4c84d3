"""Population metrics over distinct visits, stays and patients, which cannot be derived from warehouse case counts."""
