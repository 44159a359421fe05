"""Run the CLI with `python -m rowsmith`, or pass this file to `spark-submit`."""

from rowsmith.cli import main

if __name__ == "__main__":
    main()
