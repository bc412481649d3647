"""Entry point for `python -m assayframe` and `spark-submit`."""

from assayframe.cli import main

if __name__ == "__main__":
    main()
