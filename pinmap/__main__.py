"""Entry point for `python -m pinmap` and spark-submit."""

from pinmap.cli import main

if __name__ == "__main__":
    main()
