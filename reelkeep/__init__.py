"""reelkeep: turn dirty film-catalogue feeds and JSON write requests into clean,
keyed, referentially consistent tables with Spark.

Subpackages:

* ``functions`` - column expressions (cleaning, casting, list splitting, sizes, JSON).
* ``sources``   - reading feeds and text files, creating and appending tables.
* ``operators`` - DataFrame operators: constraint checks, foreign-key filters,
  first-wins / last-wins de-duplication, insert-ignore, upsert, ordered apply.
* ``plans``     - the jobs built from them: the 13-table catalogue load, person
  writes, the backup audit log, table change sets and feed profiles.
* ``streaming`` - Structured Streaming versions of the loads and write paths.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
