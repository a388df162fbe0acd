"""Entry point for ``python -m shelfwatch`` and ``spark-submit``."""

from shelfwatch.cli import main

if __name__ == "__main__":
    main()
