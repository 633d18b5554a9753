"""Entry point for ``python -m martflow`` and for ``spark-submit``."""

from martflow.cli import main

if __name__ == "__main__":
    main()
