"""Entry point for `python -m gradeflow` and `spark-submit`."""

from gradeflow.cli import main

main()
