"""Entry point for ``python -m tallyard`` and for ``spark-submit``."""

from tallyard.cli import main

if __name__ == "__main__":
    main()
