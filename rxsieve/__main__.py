"""Entry point for ``python -m rxsieve`` and for ``spark-submit``."""

from rxsieve.cli import main

main()
