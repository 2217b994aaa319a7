"""Entry point for ``python -m weekledger`` and for ``spark-submit``."""

from weekledger.cli import main

if __name__ == "__main__":
    main()
