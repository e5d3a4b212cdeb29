"""Entry point for ``python -m turfworks.llm``."""

from turfworks.llm.cli import main

main()
