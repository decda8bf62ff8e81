"""Entry point for the corpus operator CLI, ``python -m windrow.llm``."""

from windrow.llm.cli import main

main()
