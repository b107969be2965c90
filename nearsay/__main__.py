"""CLI entry point for ``python -m nearsay`` and ``spark-submit``."""

from nearsay.cli import main

if __name__ == "__main__":
    main()
