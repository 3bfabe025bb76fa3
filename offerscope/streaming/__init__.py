"""Structured Streaming jobs that keep reports current as offers and feed files arrive.

Each job reads a landing folder with ``readStream`` and keeps its own checkpoint, so it can be
stopped and restarted without losing or re-applying input. Results are written with
``foreachBatch`` into versioned tables whose versions are the micro-batch ids: a micro-batch
that is replayed after a failure rebuilds the same version from the same predecessor.
"""
