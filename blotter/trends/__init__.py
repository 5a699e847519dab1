"""Incident distributions by time, premises, address and method."""
