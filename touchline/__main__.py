"""CLI entry point, run with ``python -m touchline`` or as the ``spark-submit`` application file."""

from touchline.cli import main

if __name__ == "__main__":
    main()
