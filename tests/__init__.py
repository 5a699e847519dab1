"""Tests for the blotter library."""
