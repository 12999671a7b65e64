"""Entry point for ``python -m statcube`` and ``spark-submit``."""

from statcube.cli import main

main()
