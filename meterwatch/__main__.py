"""Entry point for ``python -m meterwatch`` and ``spark-submit``."""

from meterwatch.cli import main

if __name__ == "__main__":
    main()
