"""Entry point for ``python -m logwake`` and for ``spark-submit``."""

from logwake.cli import main

if __name__ == "__main__":
    main()
