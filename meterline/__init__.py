"""meterline: taxi trip analytics as Spark DataFrame jobs.

Land monthly trip files, clean them with validity, fare and distance-outlier
rules, load a star schema with key and type checks, report on fares, demand
and the busiest zones and routes, and train a fare model with MLlib.

Sub-packages:

* ``functions`` -- column expressions (hour keys, weekday numberings, labels).
* ``sources``   -- readers and writers (raw trips, zone lookup, landing, JDBC).
* ``operators`` -- DataFrame -> DataFrame steps (cleaning, quantiles, star
  schema, integrity checks, reports, profiling, fare model).
* ``plans``     -- whole jobs over a folder of input tables.
* ``streaming`` -- Structured Streaming versions of the cleaning and counting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
