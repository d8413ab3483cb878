"""Entry point for ``python -m filmsieve`` and for ``spark-submit``."""

from filmsieve.cli import main

if __name__ == "__main__":
    main()
