"""CLI entry point for ``python -m tickwarden`` and ``spark-submit``."""

from tickwarden.cli import main

if __name__ == "__main__":
    main()
