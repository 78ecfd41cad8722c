"""Incremental, restartable maintenance of the snapshot view."""
