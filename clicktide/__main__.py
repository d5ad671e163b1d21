"""Entry point for ``python -m clicktide`` and ``spark-submit clicktide/__main__.py``."""

from clicktide.cli import main

if __name__ == "__main__":
    main()
