"""Entry point for ``python -m flowfence`` and ``spark-submit``."""

from flowfence.cli import main

if __name__ == "__main__":
    main()
