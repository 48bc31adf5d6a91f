"""Entry point for ``python -m glossmill`` and ``spark-submit``."""

from glossmill.cli import main

if __name__ == "__main__":
    main()
