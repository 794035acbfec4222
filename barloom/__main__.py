"""Entry point for ``python -m barloom``."""

from barloom.cli import main

main()
