"""Entry point for ``python -m joulebook`` and for ``spark-submit``."""

from joulebook.cli import main

if __name__ == "__main__":
    main()
