"""CLI entry point for ``python -m windrow``."""

from windrow.cli import main

main()
