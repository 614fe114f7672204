"""Entry point for ``python -m gantryflow`` and ``spark-submit``."""

from gantryflow.cli import main

if __name__ == "__main__":
    main()
