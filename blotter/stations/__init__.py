"""Police station coverage analysis and site optimization."""
