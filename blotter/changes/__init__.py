"""Change data capture (CDC): apply corrections, deletions and recounts to stored tables."""
