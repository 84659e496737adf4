"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function starts a restartable streaming query from a
source folder into a sink folder with its own checkpoint; a stop and restart
from the same checkpoint loses no row and writes none twice. Each report
function ``(spark, root)`` runs its stream to completion (``availableNow``)
under the session's checkpoint folder and returns the final table.
"""
