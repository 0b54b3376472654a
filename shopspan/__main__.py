"""CLI entry point: ``python -m shopspan <job> --data DIR [--out DIR] [job options]``."""

from shopspan.cli import main

main()
