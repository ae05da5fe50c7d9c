"""CLI entry point for ``python -m tillflow``, also usable as the ``spark-submit`` application file."""

from tillflow.cli import main

if __name__ == "__main__":
    main()
