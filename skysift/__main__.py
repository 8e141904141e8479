"""CLI entry point for ``python -m skysift`` and ``spark-submit``."""

from skysift.cli import main

if __name__ == "__main__":
    main()
