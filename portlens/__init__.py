"""portlens: a Spark-native lake and analysis of business arrivals at ports of entry.

It cleans monthly admission records, a city-demographics sheet and an
airport-codes sheet into a Parquet lake, audits the lake, and profiles ports
of entry (traveller volume, origin concentration, median age) and cities
(race concentration, median age) to correlate the two profiles.

Subpackages:

* ``functions`` - column expressions (region codes, month tokens, number parsing);
* ``operators`` - DataFrame operators (cleaning, statistics, quality checks);
* ``sources``   - readers and writers (delivered tables, sheets, monthly files, lake);
* ``plans``     - the jobs, each a function of ``(spark, folder)``;
* ``streaming`` - incremental jobs (streamed loads, daily counts, profile upserts).
"""

__version__ = "0.1.0"
