"""Entry point of ``python -m raresift``."""

from raresift.cli import main

if __name__ == "__main__":
    main()
