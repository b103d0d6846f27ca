"""CLI entry point for ``python -m rosterlens`` and ``spark-submit rosterlens/__main__.py``."""

from rosterlens.cli import main

if __name__ == "__main__":
    main()
