"""adcast: ad-operations data jobs on Spark.

Settle delivery facts, refresh the hand-kept order, line-item and creative
catalogs, and turn hand-typed campaign sheets into checked ad-server changes.
Jobs live in :mod:`adcast.plans`; the operators they compose are in
:mod:`adcast.operators`.
"""

# Bumped whenever a job's results change; restartable runs are keyed by it.
__version__ = "0.1.0"
