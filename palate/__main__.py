"""Entry point for ``python -m palate`` and for ``spark-submit``."""

from palate.cli import main

if __name__ == "__main__":
    main()
