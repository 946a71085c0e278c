"""CLI entry point for ``python -m gridseries``."""

from gridseries.cli import main

if __name__ == "__main__":
    main()
