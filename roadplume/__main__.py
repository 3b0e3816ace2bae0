"""CLI entry point for ``python -m roadplume``."""

from roadplume.cli import main

if __name__ == "__main__":
    main()
