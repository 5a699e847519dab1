"""Cleaned views of incidents, stations, blocks and incomes, shared across analyses."""
