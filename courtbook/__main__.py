"""Entry point for ``python -m courtbook`` and ``spark-submit``."""

from courtbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
