"""Entry point for ``python -m cabflow``; can also be passed to ``spark-submit``."""

from cabflow.cli import main

if __name__ == "__main__":
    main()
