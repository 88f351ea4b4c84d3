"""Scheduled jobs that either move a store from one consistent state to the next or publish data from it."""
