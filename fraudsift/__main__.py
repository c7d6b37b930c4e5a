"""CLI entry point for ``python -m fraudsift`` and ``spark-submit``."""

from fraudsift.cli import main

if __name__ == "__main__":
    main()
