"""CLI entry point for ``python -m barscreen`` and ``spark-submit``."""

from barscreen.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
