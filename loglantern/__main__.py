"""CLI entry point for ``python -m loglantern`` and ``spark-submit``."""

from loglantern.cli import main

if __name__ == "__main__":
    main()
