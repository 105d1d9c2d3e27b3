"""Structured Streaming jobs: continuous ingest and continuously maintained price tables.

Every job writes through ``foreachBatch`` with writes that replace whole
partitions, so a micro-batch replayed after a failure rewrites exactly what
it wrote before, and the checkpoint makes a restart resume where it stopped.
"""
