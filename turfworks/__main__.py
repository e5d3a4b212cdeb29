"""Entry point for ``python -m turfworks``."""

from turfworks.cli import main

main()
