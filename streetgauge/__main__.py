"""CLI entry point for ``python -m streetgauge`` and ``spark-submit``."""

from streetgauge.cli import main

if __name__ == "__main__":
    main()
