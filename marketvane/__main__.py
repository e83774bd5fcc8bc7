"""Entry point for ``python -m marketvane`` and ``spark-submit``."""

from marketvane.cli import main

main()
