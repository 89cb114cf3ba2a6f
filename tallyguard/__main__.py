"""Run one table job from the command line.

    python -m tallyguard JOB TABLES_FOLDER [OUTPUT_FOLDER]

Prints the row count and the first rows, or writes the result as parquet
when an output folder is given.  ``python -m tallyguard --list`` lists jobs.
"""

import sys

from pyspark.sql import SparkSession

from tallyguard import jobs


def main(argv: list[str]) -> int:
    names = sorted(n for n in jobs.__all__ if callable(getattr(jobs, n)) and n not in {"table", "reference_sql", "output_folder"})
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        print("\n".join(names))
        return 0
    if argv[0] not in names or len(argv) < 2:
        print(f"unknown job or missing tables folder; jobs: {', '.join(names)}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tallyguard-{argv[0]}").getOrCreate()
    result = getattr(jobs, argv[0])(spark, argv[1])
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        print(result.count(), "rows")
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
