"""Approximate analyses with documented error bounds, for when exact results are too expensive."""
