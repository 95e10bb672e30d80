"""CLI entry point for ``python -m surgecast`` and ``spark-submit``."""

from surgecast.cli import main

if __name__ == "__main__":
    main()
