"""Command-line entry point."""

from blotter.jobs.cli import main

if __name__ == "__main__":
    main()
