"""Disaster-relief operations analytics on Apache Spark.

Reports on incidents, cases (worksites), their work items, organisations,
volunteers, hotline calls and boundary polygons are built as lazy DataFrame
plans: read the tables with ``reliefspark.sources.Tables``, pick a
``reliefspark.scope.Scope`` and call a report from ``reliefspark.plans``.
``reliefspark.jobs`` wraps every report as ``job(spark, root)``.
"""

from reliefspark.scope import Scope

__all__ = ["Scope"]
