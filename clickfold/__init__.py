"""clickfold: behavioural user profiles from clickstreams, built on Spark.

The library turns a click table and two changing dimension tables (users and
job listings) into one profile per user: how many actions, when the last one
arrived, which devices were used, which listings were visited and how much
interest the user showed in job titles, disciplines and cities. It does this
as plain DataFrame plans in batch, incrementally over stored profiles, and as
Structured Streaming jobs, and it exports the profiles as search documents.

Sub-packages:

* ``sources``   - table reads, incremental imports, change logs, file formats
* ``functions`` - column expressions shared by the operators
* ``operators`` - keyed records, joins, the profile fold, updates, mappings
* ``sinks``     - document index versions and changelog publishing
* ``plans``     - whole batch jobs that read tables from a folder
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
