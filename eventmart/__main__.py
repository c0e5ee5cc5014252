"""CLI entry point for ``python -m eventmart`` and ``spark-submit``."""

from eventmart.cli import main

if __name__ == "__main__":
    main()
