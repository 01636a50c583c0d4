"""Entry point for ``python -m modelyard JOB ...`` and ``spark-submit``."""

from modelyard.cli import main

if __name__ == "__main__":
    main()
