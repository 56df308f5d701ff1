"""Command-line entry point. This file can also be passed to ``spark-submit``."""

from pairwright.cli import main

if __name__ == "__main__":
    main()
