"""CLI entry point for ``python -m barvault`` and ``spark-submit barvault/__main__.py``."""

from barvault.cli import main

if __name__ == "__main__":
    main()
