"""Entry point for ``python -m pitchfeed`` and ``spark-submit``."""

from pitchfeed.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
