"""Report plans: each takes a ``Tables`` catalog and a ``Scope`` and returns a
lazy DataFrame."""
