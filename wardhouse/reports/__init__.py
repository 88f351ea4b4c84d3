"""Business reports on diseases, doctors, wards and costs."""
