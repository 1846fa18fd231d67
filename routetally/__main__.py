"""Entry point for ``python -m routetally`` and for ``spark-submit``."""

from routetally.cli import main

if __name__ == "__main__":
    main()
