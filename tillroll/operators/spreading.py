"""How many tasks share the lines of a shuffle.

Spark deals the rows of every shuffle to ``spark.sql.shuffle.partitions`` tasks, however many rows there are,
and joins small partitions but never splits one whose rows belong together. Where whole lines are shuffled, the
number of tasks follows the number of lines, so a larger history takes more tasks instead of more memory in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Lines that a task holds at once, about 200 MB of order lines.
LINES_PER_TASK = 500_000
# With more partitions than this, Spark sorts all that a task writes in memory instead of writing each partition directly.
MOST_TASKS = 200


def tasks_for(
    spark: SparkSession, n_lines: int, lines_per_task: int = LINES_PER_TASK, *, apart: bool = False, most: int = MOST_TASKS
) -> int | None:
    """Tasks that ``n_lines`` need, or None where the session's number of shuffle partitions is enough.

    Adaptive execution joins those partitions to as few tasks as there are cores, however many lines each then
    holds. With ``apart``, they are therefore enough only if that few tasks would do as well. ``most`` may be higher
    where the tasks before the shuffle are small too, so that what they write can be sorted in memory.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = min(-(-n_lines // lines_per_task), max(most, partitions))
    return n if n > (min(partitions, spark.sparkContext.defaultParallelism) if apart else partitions) else None


def spread(lines: DataFrame, n_tasks: int | None, *keys: str | Column) -> DataFrame:
    """Deal ``lines`` by ``keys`` to ``n_tasks`` tasks; None leaves them to the shuffle that the next step makes."""
    return lines if n_tasks is None else lines.repartition(n_tasks, *keys)
