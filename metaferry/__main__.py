"""Entry point for ``python -m metaferry`` and for ``spark-submit``."""

from metaferry.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
