"""CLI entry point for ``python -m tablemill`` and ``spark-submit``."""

from tablemill.cli import main

if __name__ == "__main__":
    main()
