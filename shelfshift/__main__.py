"""Entry point for ``python -m shelfshift`` and spark-submit."""

from shelfshift.cli import main

if __name__ == "__main__":
    main()
