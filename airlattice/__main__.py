"""Entry point for `python -m airlattice` and spark-submit."""

from airlattice.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
