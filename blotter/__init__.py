"""Spark analytics for police incident reports, census blocks, incomes and stations."""
