"""Command-line entry point."""

from barwright.cli import main

main()
