"""Entry point for ``python -m tideglass`` and for spark-submit."""

from tideglass.cli import main

if __name__ == "__main__":
    main()
