"""Command-line entry point."""

from paperloom.cli import main

main()
