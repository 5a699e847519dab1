"""Job entry points that read source files and write results."""
