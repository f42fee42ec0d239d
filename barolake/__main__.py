"""Entry point for ``python -m barolake`` and ``spark-submit``."""

from barolake.cli import main

if __name__ == "__main__":
    main()
