"""Spark analytics over road-crash records.

The library reads six typed crash tables (units, persons, charges, damages,
licence endorsements and licence restrictions) plus the raw lines of crash
feed files, and answers questions about them as lazy Spark DataFrames.

Sub-packages:

* ``sources``   - declared schemas, table readers, feed-line parsing and loading.
* ``functions`` - column expressions (damage levels, VIN checks, time parsing).
* ``operators`` - reusable DataFrame operators (top-k, per-group winners,
  bounded broadcast semi-joins, latest-wins merges, connected components).
* ``plans``     - the analyses themselves, one function per question.
* ``streaming`` - Structured Streaming jobs over arriving feed files and rows.
* ``models``    - MLlib pipelines that learn fatality and hit-and-run risk.
"""

__version__ = "0.1.0"
