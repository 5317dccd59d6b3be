"""meteoflow: daily station-weather jobs on Spark.

Landed observation files and station lists are typed, enriched with station,
inventory, unit and quality metadata, pivoted into one row per station and day,
checked, and narrated in resumable batches by a pluggable text model.
"""

__version__ = "0.1.0"
