"""Entry point for ``python -m stakelens`` and ``spark-submit``."""

from stakelens.cli import main

if __name__ == "__main__":
    main()
