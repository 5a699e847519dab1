"""Execution planning utilities: checkpointing, size-checked broadcasts and skew handling."""
