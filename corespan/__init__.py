"""corespan: retail popularity, word statistics and k-center clustering as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- typed tables from raw text, point files and parquet tables
* ``functions`` -- column expressions shared by the operators (distances, parsers)
* ``operators`` -- DataFrame-to-DataFrame operators (retail, text, distance joins, clustering)
* ``plans``     -- end-to-end jobs that read a folder of tables and run the operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
